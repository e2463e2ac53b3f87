"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_MIXED_SCRIPT_TEXT = "Ünï ÇÖ dé\u00a0x 日本語 🙂 \x00 e\u0301"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    _MIXED_SCRIPT_TEXT,
    "a\n\na\n \n \na\r\n",
    "x" * 5000,
]


def documents(
    spark: SparkSession, texts: Iterable[str | None | tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id long, text string").coalesce(num_partitions)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns for the given names, names that operators use internally, and a name that needs quoting."""
    defaults = [
        "key",
        "group",
        "size",
        "start",
        "end",
        "bytes",
        "digest",
        "left",
        "serial",
        "space",
        "block_id",
        "a.b",
    ]
    return df.withColumns({name: F.lit("clutter") for name in [*defaults, *names]})


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
