"""Exact word, line and character counts, and the derived ratios used by quality rules."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.llm.batches import flatten_bytes, with_computed_columns
from wardsight.llm.words import Words, factorize_pairs

REPEAT_WINDOW = 8

# Count column -> the ASCII characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
_SHORT_WORD_CHARS = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Ratio name -> (numerator column, denominator column).
_RATIO_DEFINITIONS = {
    "mean_word_length": ("word_chars", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by n-grams repeated within each text. N-gram ids are assigned by prefix doubling."""
    ngram_ids = factorize_pairs(words.owners, words.ids)
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        ngram_ids = factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        width = width + step
    # The ids incorporate the text index, so an n-gram that crosses a text boundary is always unique.
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return words.totals(is_repeated)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.ids
    ]
    is_duplicate = pd.Index(factorize_pairs(lines.owners, lines.ids)).duplicated()
    return {
        "n_lines": lines.totals(has_word),
        "n_dup_lines": lines.totals(has_word & is_duplicate),
    }


def _count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    lookup_tables = {
        name: np.isin(np.arange(256), list(chars.encode()))
        for name, chars in _CHARACTER_CLASSES.items()
    }
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(table[data]), offsets))
        for name, table in lookup_tables.items()
    }


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    return {
        "n_words": words.counts,
        "word_chars": words.totals(lengths),
        "n_short_words": words.totals(lengths <= _SHORT_WORD_CHARS),
        "n_repeat_words": _count_repeated_words(words),
        **_count_lines(texts),
        **_count_character_classes(texts),
    }


def with_text_counts(documents: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` for each full text, overwriting existing columns with those names.

    All counts are zero for a null or empty text. Words are split on ASCII whitespace and measured in code points.
    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts the words covered by any n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text, including
    its first occurrence.
    """
    return with_computed_columns(
        documents, "text", _counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def build_statistic_columns() -> dict[str, Column]:
    """Build named word count and ratio expressions from the count columns. A zero denominator gives zero."""
    ratios = {
        name: F.zeroifnull(F.try_divide(numerator, denominator))
        for name, (numerator, denominator) in _RATIO_DEFINITIONS.items()
    }
    return {"n_words": F.col("n_words").cast("double"), **ratios}
