"""Rule definitions for the licence scan: spelling normalisations, sentence patterns and ordered matching rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """Matches a licence when the given sentences appear consecutively."""

    licence: str
    family: str
    sentences: Sequence[str]


@dataclass(frozen=True)
class RuleSet:
    """Configuration for a licence scan. All patterns are Java regular expressions.

    Attributes:
        cues: lowercase keywords for prefiltering. Every licence sentence contains at least one.
        spellings: patterns and their replacements, applied in order to a sentence of lowercase words.
        sentences: the pattern for each sentence identifier. A sentence gets the first identifier that matches.
        rules: applied in order. A sentence consumed by one rule is unavailable to later ones.
    """

    cues: Sequence[str]
    spellings: Mapping[str, str]
    sentences: Mapping[str, str]
    rules: Sequence[Rule]


# Ordered from most to least restrictive.
FAMILIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)

_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "advertising",
    "endorse",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

_SPELLING_REPLACEMENTS = {
    r"\blicenc": "licens",
    r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)": "lgpl",
    r"\b(?:gnu )?affero (?:general public license|gpl)": "agpl",
    r"\b(?:gnu )?general public license(?: gpl)?|\bgnu gpl": "gpl",
    r"\bmozilla public license": "mpl",
    r"\beclipse public license": "epl",
    r"\bcreative commons(?: license)?": "cc",
    r"\bcc attribution": "cc by",
    r"\bnon ?commercial": "nc",
    r"\bshare ?alike": "sa",
    r"\bno ?deriv(?:ative works|atives|s)": "nd",
    r"(?:\b|(?<=gpl))(?:version |ver |v ?)(?=\d)": " ",
    r"(?<=\d)\.0\b": "",
    r" {2,}": " ",
}

# The leading phrase that distinguishes a licence grant from a mention of the licence's name.
_GRANT_PATTERN = (
    r"(?:\b(?:under|subject to|governed by) (?:the terms (?:and conditions )?of )?|^license |\blicense identifier )"
    r"(?:the |an? )?(?:gnu )?"
)

# Sentence patterns for licence texts and file headers.
_CLAUSES = {
    "denial": r"\b(?:not|never|no longer|isn t) (?:\w+ )?(?:licensed|released|distributed|available|in the public)\b",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "unlicense-dedication": r"free and unencumbered software released into the public domain",
    "dedication": r"\b(?:dedicated to|released (?:in)?to|placed in(?:to)?|(?:work|file|text) is in) the public domain",
}

# Generic sentences that can accompany any licence. These are matched last.
_BOILERPLATE_CLAUSES = {
    "rights-reserved": r"\ball rights reserved\b",
    "no-warranty": r"\bprovided .{0,60}\bas is\b|\bwithout (?:any )?warrant(?:y|ies)\b",
    "copyright": r"^(?:copyright|©) (?:c |© )?\d{4}\b",
}

_GNU_VERSIONS = {"AGPL": ("3.0",), "LGPL": ("3.0", "2.1", "2.0"), "GPL": ("3.0", "2.0")}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")
_CC_FAMILIES = {
    "CC-BY-NC-ND": "non-commercial",
    "CC-BY-NC-SA": "non-commercial",
    "CC-BY-NC": "non-commercial",
    "CC-BY-ND": "no-derivatives",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}


def _expand_versions(
    name: str, family: str, versions: Sequence[str]
) -> list[tuple[str, str, str]]:
    """Return an (identifier, family, pattern) entry for each version of a licence, then an unversioned fallback."""
    base = name.lower().replace("-", " ")
    filler = "(?: software)?(?: license)?(?: as published by the free software foundation)?(?: either)?"
    patterns = {
        version: version.removesuffix(".0").replace(".", r"\.") for version in versions
    }
    versioned = [
        (f"{name}-{version}", family, f"{base}{filler} ?{pattern}")
        for version, pattern in patterns.items()
    ]
    return [*versioned, (name, family, base)]


# Licences that a single sentence can grant by name: SPDX identifier, family, and normalised name pattern.
_NAMED_LICENCES = [
    *(
        entry
        for name, versions in _GNU_VERSIONS.items()
        for entry in _expand_versions(name, "copyleft", versions)
    ),
    *(
        entry
        for name, family in _CC_FAMILIES.items()
        for entry in _expand_versions(name, family, _CC_VERSIONS)
    ),
    *_expand_versions("MPL", "copyleft", ("2.0", "1.1")),
    *_expand_versions("EPL", "copyleft", ("2.0", "1.0")),
    *_expand_versions("Apache", "permissive", ("2.0", "1.1")),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSD", "permissive", "bsd"),
    ("MIT", "permissive", "mit(?= license| style|$)"),
    ("ISC", "permissive", "isc"),
    ("CC0-1.0", "public-domain", "(?:cc )?cc(?:0| zero)"),
    ("Unlicense", "public-domain", "unlicense"),
]

_BSD_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")

COMMON_LICENCES = RuleSet(
    cues=_KEYWORDS,
    spellings=_SPELLING_REPLACEMENTS,
    sentences={
        **_CLAUSES,
        **{
            f"grant-{licence}": rf"{_GRANT_PATTERN}{name}\b"
            for licence, _, name in _NAMED_LICENCES
        },
        **_BOILERPLATE_CLAUSES,
    },
    rules=[
        Rule(
            "BSD-4-Clause",
            "permissive",
            (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
        ),
        Rule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
        Rule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
        Rule("MIT", "permissive", ("mit-permission", "mit-notice")),
        Rule("MIT-0", "permissive", ("mit-permission", "no-warranty")),
        Rule("ISC", "permissive", ("isc-permission",)),
        Rule("Zlib", "permissive", ("zlib-permission",)),
        Rule("Unlicense", "public-domain", ("unlicense-dedication",)),
        *(
            Rule(licence, family, (f"grant-{licence}",))
            for licence, family, _ in _NAMED_LICENCES
        ),
        Rule("public-domain", "public-domain", ("dedication",)),
        Rule("all-rights-reserved", "proprietary", ("rights-reserved",)),
    ],
)
