"""Extract text from HTML, one line per block, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import count

MAIN_REGION = 1

# Block elements end a line. Containers are the block elements that only group other blocks.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav table td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr li menu ol p".split(),
    "pre section summary th tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Boilerplate is detected by tag, by ARIA role, and by keywords in a class or id. Full-page wrappers often contain
# one of the keywords in _BOILERPLATE_NAMES too.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_HEADER_NAMES = frozenset("header logo masthead topbar".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer disqus foot footer gdpr menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
# Classes with these prefixes or suffixes describe an element's context, topic or state, not the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
_MODIFIER_SUFFIXES = ("-closed", "-disabled", "-enabled", "-free", "-open")
# Combined with one of these words, "sidebar" may refer to a layout that contains a sidebar.
_LAYOUT_NAMES = frozenset("content layout page site template".split())
# Boilerplate elements that can't contain ``main``, so they are implicitly closed when it starts.
_LANDMARK_TAGS = ("aside", "footer", "header", "nav")

# The minimum prose length of an article, and the share of a page's prose that marks an element as its wrapper.
_MIN_ARTICLE_CHARS = 400
_WRAPPER_SHARE = 0.8

_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_TOKEN = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>iframe|noscript|script|style|template|textarea|title)(?=[\s/>])
        {_TAG_REST}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_TAG_REST})>?
    | <[!?/][^>]*+>?
    | (?P<text>[^<]++|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True)
class Line:
    """The text of one block.

    Attributes:
        prose: the number of characters outside links; zero for an entry in a list of links.
        region: a unique id above ``MAIN_REGION`` inside an ``article``; else ``MAIN_REGION`` inside ``main``, else 0.
        gap: the number of containers opened or closed since the previous line, each a blank line in the stripped
            page. Capped at one after a headline, to keep the headline with the content that follows.
    """

    text: str
    prose: int
    region: int
    gap: int


@dataclass(slots=True)
class _Element:
    """An open element and its inherited state. The ``suspected`` boilerplate flag is reset if it has main content."""

    tag: str
    furniture: bool = False
    suspected: bool = False
    header: bool = False
    region: int = 0


def _open_element(
    parent: _Element,
    tag: str,
    attribute_text: str,
    new_region: int,
    trust_wrappers: bool,
) -> _Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    class_and_id = (
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
        if tag not in ("html", "body")
        else ""
    )
    keywords = {
        word.lower()
        for css_name in class_and_id.split()
        if not css_name.startswith(_MODIFIER_PREFIXES)
        and not css_name.endswith(_MODIFIER_SUFFIXES)
        for word in _NAME_WORD.findall(css_name)
    }
    is_hidden = "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )
    is_headline = tag in _HEADING_TAGS and parent.region > 0
    own_region = (
        new_region
        if "article" in (tag, role)
        else MAIN_REGION if "main" in (tag, role) else 0
    )
    signals = (keywords & _BOILERPLATE_NAMES) | ({tag} & {"form"})
    may_be_wrapper = signals == {"form"} or (
        signals == {"sidebar"} and not keywords.isdisjoint(_LAYOUT_NAMES)
    )
    in_header = (
        (parent.header and not own_region)
        or tag == "header"
        or not keywords.isdisjoint(_HEADER_NAMES)
    )
    return _Element(
        tag,
        furniture=parent.furniture
        or is_hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES,
        suspected=parent.suspected
        or (bool(signals) and not (trust_wrappers and may_be_wrapper)),
        header=in_header and not is_headline,
        region=(
            parent.region
            if parent.region > MAIN_REGION
            else max(parent.region, own_region)
        ),
    )


class _BoilerplateStripper:
    """Tracks the stack of open elements and collects non-boilerplate text."""

    def __init__(self, trust_wrappers: bool):
        self.lines: list[Line] = []
        self.prose = 0
        self._trust_wrappers = trust_wrappers
        self._open = [_Element("")]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_parts: list[str] = []
        self._region = 0
        self._regions = count(MAIN_REGION + 1)
        self._gap = 0
        self._after_headline = False

    def _shows_text(self) -> bool:
        element = self._open[-1]
        return not (element.furniture or element.suspected or element.header)

    def _passed(self, tag: str) -> None:
        self._gap += tag in _CONTAINER_TAGS and self._shows_text()

    def add_text(self, text: str) -> None:
        if self._shows_text():
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._region = self._open[-1].region
            if self._depths["a"]:
                self._link_parts.append(text)

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            prose_chars = len(text) - len(" ".join("".join(self._link_parts).split()))
            if 3 * prose_chars < len(text):
                in_body_text = self._region and any(
                    self._depths[tag] for tag in ("p", *_HEADING_TAGS)
                )
                prose_chars = max(prose_chars, 1) if in_body_text else 0
            is_headline = self._depths["h1"] > 0
            gap = (
                min(self._gap, 1)
                if self._after_headline and not is_headline
                else self._gap
            )
            self.lines.append(Line(text, prose_chars, self._region, gap))
            self.prose += prose_chars
            self._gap, self._after_headline = 0, is_headline
        self._parts, self._link_parts = [], []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._shows_text():
            self.end_line()
        if tag in _VOID_TAGS or (tag != "a" and _SELF_CLOSED.search(attributes[-2:])):
            return
        if tag in _BLOCK_TAGS and not self._depths["button"]:
            self.end("p")
        if tag == "main":
            for landmark in _LANDMARK_TAGS:
                self.end(landmark)
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.end(tag)
        self._open.append(
            _open_element(
                self._open[-1],
                tag,
                attributes,
                next(self._regions),
                self._trust_wrappers,
            )
        )
        self._depths[tag] += 1
        if tag == "main" or (tag == "h1" and self._awaits_story()):
            self._clear_suspicion()
        self._passed(tag)

    def _awaits_story(self) -> bool:
        """Return whether a headline here could be the page's main headline, not a sidebar or comment heading."""
        return not self._region and (
            self.prose < _MIN_ARTICLE_CHARS or self._open[-1].region > 0
        )

    def _clear_suspicion(self) -> None:
        for element in reversed(self._open):
            if not element.suspected:
                break
            element.suspected = False

    def end(self, tag: str) -> None:
        """Close the innermost matching element and its descendants. An inline end tag never closes a block."""
        if not self._depths[tag]:
            return
        if tag in _BLOCK_TAGS and self._shows_text():
            self.end_line()
        self._passed(tag)
        closes_blocks = tag in _BLOCK_TAGS or tag == "a" or not self._shows_text()
        while closes_blocks or self._open[-1].tag not in _BLOCK_TAGS:
            closed_tag = self._open.pop().tag
            self._depths[closed_tag] -= 1
            if closed_tag == tag:
                break


def _strip_boilerplate(html: str, trust_wrappers: bool) -> _BoilerplateStripper:
    stripper = _BoilerplateStripper(trust_wrappers)
    for token in _TOKEN.finditer(html):
        _, closing, tag, attributes, text = token.groups()
        if text:
            stripper.add_text(text)
        elif closing:
            stripper.end(tag.lower())
        elif tag:
            stripper.start(tag.lower(), attributes)
    stripper.end_line()
    return stripper


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's text blocks in order, without scripts, styles or boilerplate.

    Character references are decoded and whitespace is collapsed. Some sites wrap the whole page in a form, or in an
    element named after the sidebar it contains. Such wrappers are included if there is no ``main`` or ``article``
    content outside them and they contain nearly all the prose.
    """
    strict = _strip_boilerplate(html, trust_wrappers=False)
    if any(line.region for line in strict.lines):
        return strict.lines
    lenient = _strip_boilerplate(html, trust_wrappers=True)
    wrapped_chars = lenient.prose - strict.prose
    return (
        lenient.lines
        if wrapped_chars >= max(_MIN_ARTICLE_CHARS, _WRAPPER_SHARE * lenient.prose)
        else strict.lines
    )
