import html
import re

import pytest

from tests.llm.support import prose, with_extra_columns
from tests.support import assert_rows, make_df, sample_data_dir, read_parquet_rows
from wardsight.llm import queries
from wardsight.llm.html_extraction import LineBlockConfig, extract_main_text

FIRST = prose(1, 80)
SECOND = prose(2, 60)
NOISE = prose(3, 70)
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><h2>Part</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nPart\n{SECOND}\nEnd."
MENU = (
    "<ul>"
    + "".join(f"<li><a href='/{number}'>Section {number}</a>" for number in range(8))
    + "</ul>"
)

LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><aside>{NOISE}</aside><footer>x",
    "class names": f"<div class='top-menu'>{NOISE}</div><div>{ARTICLE_HTML}</div><div id='readerComments'><p>{NOISE}</div>",
    "no hints": f"<div><div>Welcome</div>{MENU}</div><div>{ARTICLE_HTML}</div><div><p>Imprint</p><p>Since 2001</p></div>",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<div><p>A reader</p><p>{prose(5, 45)}</p></div>" * 9,
    "sections": f"<div><section>{ARTICLE_HTML.replace('<p>End', '</section><section><p>End')}</section></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<td><p>Weather</p><p>Sunny</p></table>",
    "unnamed notice": f"<div>{NOISE}</div><main><article>{ARTICLE_HTML}</article><div><p>{NOISE}</p></div></main>",
    "teasers": f"<article>{ARTICLE_HTML}</article><div><article><h2><a href=/>Next</a></h2><p>Read on.</p></article></div>",
    "comment articles": f"<article>{ARTICLE_HTML}</article><ol class='comment-list'><li><article><p>{NOISE}</article></ol>",
    "misleading wrappers": f"<body class='sidebar'><form><div class='sidebar-layout'><article>{ARTICLE_HTML}</article>",
    "headline in a header": f"<article><header><h1>Title</h1><p>By someone</p></header>{ARTICLE_HTML[14:]}</article>",
    "furniture inside": "<article>"
    + ARTICLE_HTML.replace(
        "<p>End",
        f"<div class='ad'><div>{NOISE}</div></div>{MENU}<form>Mail</form><p hidden>x<p>End",
    ),
    "state classes": f"<article class='post comments-open'>{ARTICLE_HTML}</article><div class='comments'><p>{NOISE}</div>",
    "unclosed menu": f"<nav>{MENU}<main>{ARTICLE_HTML}</main>",
    "unclosed header": f"<div class='header'>Site<article>{ARTICLE_HTML}</article>",
    "headline of comments": f"<div>{ARTICLE_HTML}</div><div id='comments'><h1>Comments</h1><p>{NOISE}</div>",
    "headline by itself": f"<div><div><h1>Title</h1></div><div>{ARTICLE_HTML[14:]}</div></div>",
    "unquoted path": f"<div>{ARTICLE_HTML}</div><div class=comments data-thread=/7/><p>{NOISE}</div>",
    "block in a button": ARTICLE_HTML.replace(
        "End.", "End.<button><div>Close</div></button>"
    ),
    "code": f"<title>{NOISE}</title><script>x = '</p><p>{NOISE}'</script><!-- <p>{NOISE} -->{ARTICLE_HTML}<style>{NOISE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert LineBlockConfig().main_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id='all'>",
        "<div class='layout sidebar-right'>",
        "<div class='content-sidebar'><article>",
    ],
)
def test_extracts_untitled_article_from_boilerplate_like_wrapper(wrapper):
    page = f"{wrapper}<div><p>{FIRST}<p>{SECOND}</div><div class='sidebar'><p>{NOISE}</div>"
    assert LineBlockConfig().main_text(page) == f"{FIRST}\n{SECOND}"


def test_boilerplate_only_page_returns_empty_text():
    page = f"<form><p>Sign up for our letter</form><div class='sidebar'><p>{FIRST}</div><div class='ad'>{NOISE}</div>"
    assert LineBlockConfig().main_text(page) == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<P title='a > b'>a &amp;lt; <B>b</b>old&nbsp;&#233;\n\t&#x1F642; 1 < 2",
            "a &lt; bold é 🙂 1 < 2",
        ),
        (
            "<p><b>one<br><p>two</b> and <a href=x>a link</a> in a line</i></div><p",
            "one\ntwo and a link in a line",
        ),
        (f"plain &#{'9' * 5000}; &#000000000065;", "plain \ufffd A"),
        (MENU, ""),
        ("<div>" * 50_000 + "deep" + "<b " * 50_000, "deep"),
    ],
    ids=["references", "unclosed", "numbers", "only links", "nested"],
)
def test_malformed_html(page, text):
    assert LineBlockConfig().main_text(page) == text


def test_edge_case_rows(spark):
    long_text = prose(4, 500_000)
    rows = [
        (1, None),
        (2, ""),
        (None, ARTICLE_HTML),
        (None, ARTICLE_HTML),
        (3, f"<p>{long_text}"),
    ]
    pages_df = with_extra_columns(
        make_df(spark, rows, "page_id long, html string"), "Text"
    )
    extracted_df = extract_main_text(pages_df)
    expected = [
        (1, ""),
        (2, ""),
        (None, ARTICLE_TEXT),
        (None, ARTICLE_TEXT),
        (3, long_text),
    ]
    assert_rows(extracted_df.select("page_id", "text"), expected)
    assert extracted_df.columns == [*pages_df.columns[:-1], "text"]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_on_sample_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in blocks
                ),
            )
        )

    sf_dir = sample_data_dir("sf0.01")
    pages = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_parquet_rows(f"{sf_dir}/pages.parquet")
    ]
    assert_rows(
        queries.page_main_texts(spark, sf_dir),
        [(*page, len(page[2])) for page in pages],
    )
