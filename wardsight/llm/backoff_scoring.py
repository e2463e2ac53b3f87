"""Stupid Backoff scoring, based on Brants et al., "Large language models in machine translation" (2007).

A word's score is the relative frequency of the longest known n-gram ending in it, multiplied by a constant for each
backoff to a lower order. The model is fully distributed: it consists of one hash-partitioned count table per order,
which is joined to the documents' exploded n-grams.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.llm.batches import Columns, to_list_array, map_batches
from wardsight.llm.gram_counts import (
    Blocks,
    count_ngrams,
    iter_blocks,
    explode_ngrams,
    join_ngram_counts,
    decompress_counts,
)
from wardsight.llm.staging import staging
from wardsight.llm.words import Words, factorize_pairs
from wardsight.sources.workspace import materialize

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4


def _ngram_hashes(size: int, words: Words) -> np.ndarray:
    return words.gram_hashes(size)[words.places >= size - 1]


def _ngram_counts_by_word(
    words: Words, size: int, ngram_counts: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, given the counts of the block's distinct n-grams."""
    ngram_ids = np.unique(_ngram_hashes(size, words), return_inverse=True)[1]
    has_ngram = words.places >= size - 1
    counts = np.zeros(len(words.ids))
    counts[has_ngram] = ngram_counts[ngram_ids]
    if leave_one_out:
        doc_ngram_ids = factorize_pairs(words.owners[has_ngram], ngram_ids)
        counts[has_ngram] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
    return counts


def _compute_scores(
    words: Words, counts: Sequence[np.ndarray], corpus_sizes: np.ndarray, backoff: float
) -> Columns:
    """Sum scores per document, given each word's n-gram counts by order and the corpus word count for each document."""
    context_counts = corpus_sizes[words.owners]
    scores = 1 / (context_counts + 1)
    matched_orders = np.zeros(len(words.ids), np.int64)
    for size, count in enumerate(counts, 1):
        scores[words.places >= size - 1] *= backoff
        matches = np.flatnonzero((count > 0) & (context_counts > 0))
        scores[matches], matched_orders[matches] = (
            count[matches] / context_counts[matches],
            size,
        )
        context_counts = np.roll(count, 1)
    n_docs = len(words.counts)
    n_orders = len(counts) + 1
    words_by_order = np.bincount(
        words.owners * n_orders + matched_orders, minlength=n_docs * n_orders
    )
    return {
        "n_words": words.counts,
        "log10_score": np.bincount(words.owners, np.log10(scores), n_docs),
        "words_by_order": to_list_array(
            words_by_order, np.arange(n_docs + 1) * n_orders
        ),
    }


def score_documents(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``perplexity`` and ``words_by_order`` for each input row.

    N-gram counts come from the whole ``corpus``. If it is omitted, each document is scored against all other rows
    (leave-one-out), since its own n-grams would always match. Text is split on ASCII whitespace, and only A to Z are
    lowercased. An out-of-vocabulary word scores ``backoff / (corpus word count + 1)``. ``words_by_order`` counts
    words by the order of their longest known n-gram, with 0 for out-of-vocabulary words. Scores aren't normalised,
    so perplexity is only meaningful for relative comparison.

    Null or empty text gets a score of 0 and a null perplexity. Duplicate rows are preserved and contribute to each
    other's counts, and ids may be null. Other columns are dropped.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1."
        )
    sizes = range(1, order + 1)
    leave_one_out = corpus is None
    with staging(documents.sparkSession) as stages:
        blocks = Blocks.store(stages, documents)
        corpus_blocks = blocks if leave_one_out else Blocks.store(stages, corpus)
        n_shards = max(blocks.shards, corpus_blocks.shards)
        total_words = corpus_blocks.n_words
        joined = blocks.rows
        for size in sizes:
            exploded = explode_ngrams(blocks, partial(_ngram_hashes, size), n_shards)
            # Leave-one-out scoring can prune singleton n-grams, since no other document contains them.
            count_table = (
                count_ngrams(exploded, min_count=2)
                if leave_one_out
                else count_ngrams(
                    explode_ngrams(
                        corpus_blocks, partial(_ngram_hashes, size), n_shards
                    ),
                    min_count=1,
                )
            )
            joined = joined.join(
                stages.store(
                    join_ngram_counts(exploded, count_table, f"counts_{size}")
                ),
                "block_id",
                "left",
            )

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in iter_blocks(batches):
                words = Words.lowered(block["texts"].values)
                block_counts = (
                    decompress_counts(block[f"counts_{size}"].values) for size in sizes
                )
                counts = [
                    _ngram_counts_by_word(words, size, ngram_counts, leave_one_out)
                    for size, ngram_counts in zip(sizes, block_counts)
                ]
                corpus_sizes = total_words - words.counts * leave_one_out
                yield {
                    "doc_id": block["doc_ids"].values,
                    **_compute_scores(words, counts, corpus_sizes, backoff),
                }

        schema = (
            "doc_id long, n_words long, log10_score double, words_by_order array<long>"
        )
        scored = materialize(map_batches(joined, score_batches, schema))
    perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words")).alias(
        "perplexity"
    )
    return scored.select(
        "doc_id", "n_words", "log10_score", perplexity, "words_by_order"
    )
