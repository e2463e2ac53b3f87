"""Which licences a text states, recognised sentence by sentence with built-in functions alone.

A text becomes the sequence of the identifiers of its known licence sentences, and ordered rules are matched against
that sequence. So the BSD licences differ by the clauses that follow each other, and naming a licence grants nothing.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.llm.batches import explode_structs
from wardsight.llm.licence_rules import COMMON_LICENCES, FAMILIES, Rule, RuleSet

# A sentence ends at closing punctuation before white space, at the colon before a list, at an empty line and with
# an SPDX line. It runs on over plain line breaks, since licence texts are wrapped.
_SENTENCE_END = r"[.!?](?<!\b(?:v|ver|inc|ltd)\.)[\"')]?\s|:(?<=met:)|\n[ \t\r*#/]*+\n|\n(?=[ \t*#/]*+(?:spdx-|licen[cs]e:))"
_TAG_LINE = r"(licen[cs]e(?:-identifier)?:[ \t]*+\S[^\n]*+)"
_NON_WORD = r"(?:[^\p{L}\p{N}©.]|(?<!\d)\.|\.(?!\d))++"

# The customary reservation above a licence belongs to that licence.
_HEADING = "(?:<copyright><rights-reserved>|<rights-reserved>(?=<bsd-))?"


def _has_keyword(text: Column, book: RuleSet) -> Column:
    return reduce(operator.or_, (text.contains(cue) for cue in book.cues))


def _normalise_sentence(sentence: Column, book: RuleSet) -> Column:
    words = F.regexp_replace(sentence, _NON_WORD, " ")
    return F.trim(
        reduce(
            lambda text, spelling: F.regexp_replace(text, *spelling),
            book.spellings.items(),
            words,
        )
    )


def _identify_sentence(sentence: Column, book: RuleSet) -> Column:
    return F.coalesce(
        *(
            F.when(sentence.rlike(pattern), name)
            for name, pattern in book.sentences.items()
        )
    )


def identify_licence_sentences(text: Column, book: RuleSet = COMMON_LICENCES) -> Column:
    """The identifiers of a text's known licence sentences, in order. Only texts and sentences with a cue are parsed."""
    cued_text = F.filter(
        F.array(F.lower(text)), lambda lowered: _has_keyword(lowered, book)
    )
    split = F.transform(
        cued_text,
        lambda lowered: F.split(
            F.regexp_replace(lowered, _TAG_LINE, "$1. "), _SENTENCE_END
        ),
    )
    sentences = F.filter(
        F.flatten(split), lambda sentence: _has_keyword(sentence, book)
    )
    normalised = F.transform(
        sentences, lambda sentence: _normalise_sentence(sentence, book)
    )
    return F.array_compact(
        F.transform(normalised, lambda sentence: _identify_sentence(sentence, book))
    )


def _rule_literal(rule: Rule) -> Column:
    pattern = _HEADING + "".join(f"<{re.escape(name)}>" for name in rule.sentences)
    verdict = F.struct(
        F.lit(FAMILIES.index(rule.family)).alias("family"),
        F.lit(rule.licence).alias("licence"),
    )
    return F.struct(
        F.lit(pattern).alias("pattern"),
        F.lit(rule.sentences[0]).alias("first"),
        verdict.alias("verdict"),
    )


def _match_licences(identifiers: Column, book: RuleSet) -> Column:
    """A struct of the licences found, the strictest one and its family."""

    def state(unused: Column, found: Column) -> Column:
        return F.struct(unused.alias("unused"), found.alias("found"))

    def apply(before: Column, rule: Column) -> Column:
        after = state(
            F.regexp_replace(before.unused, rule.pattern, "<>"),
            F.array_append(before.found, rule.verdict),
        )
        return F.when(F.regexp_like(before.unused, rule.pattern), after).otherwise(
            before
        )

    def summary(last: Column) -> Column:
        strictest = F.array_min(last.found)
        return F.struct(
            F.array_distinct(last.found["licence"]).alias("licences"),
            strictest.licence.alias("licence"),
            F.get(F.lit(list(FAMILIES)), strictest.family).alias("licence_family"),
        )

    rules = F.filter(
        F.array(*map(_rule_literal, book.rules)),
        lambda rule: F.array_contains(identifiers, rule.first),
    )
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    nothing = F.array().cast("array<struct<family: int, licence: string>>")
    return F.aggregate(rules, state(sequence, nothing), apply, summary)


def scan_licences(documents: DataFrame, book: RuleSet = COMMON_LICENCES) -> DataFrame:
    """Add what each whole text says about its licence.

    ``licence_sentences`` are the identifiers of its known sentences, and ``licences`` what the rules make of them,
    in rule order. ``licence`` is the most restrictive of these, the first by name on a tie, and ``licence_family``
    its family. A null or empty text, like any without a licence, has two empty lists and two nulls. Each row is
    scanned by itself, so repeated rows repeat and nothing is shuffled. Columns of these four names are replaced.
    """
    sentences = F.struct(
        identify_licence_sentences(F.col("text"), book).alias("licence_sentences")
    )
    recognised = explode_structs(documents, F.array(sentences), ["licence_sentences"])
    verdicts = _match_licences(F.col("licence_sentences"), book)
    return explode_structs(
        recognised, F.array(verdicts), ["licences", "licence", "licence_family"]
    )
