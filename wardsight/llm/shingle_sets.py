"""Per-document word shingle sets, sorted by document frequency across the corpus."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from wardsight.llm.batches import (
    Columns,
    sizes_to_offsets,
    to_list_array,
    map_batches,
    run_start_mask,
)
from wardsight.llm.gram_counts import (
    Blocks,
    count_ngrams,
    iter_blocks,
    explode_ngrams,
    join_ngram_counts,
    decompress_counts,
)
from wardsight.llm.staging import StageStore
from wardsight.llm.words import Words


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: words per shingle (``shingle_words``) and minimum Jaccard similarity (``percent``)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be between 1 and 100."
            )


def _index_shingles(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and its sorted, distinct (text index, shingle index) pairs as two arrays."""
    is_shingle_end = (
        words.places >= np.minimum(words.counts, shingle_size)[words.owners] - 1
    )
    shingles, shingle_indices = np.unique(
        words.gram_hashes(shingle_size)[is_shingle_end], return_inverse=True
    )
    packed_pairs = np.sort(words.owners[is_shingle_end] << 32 | shingle_indices)
    return shingles, *np.divmod(packed_pairs[run_start_mask(packed_pairs)], 2**32)


def _summarise_shingle_sets(
    words: Words, frequencies: np.ndarray, config: SimilarityConfig
) -> Columns:
    shingles, text_indices, shingle_indices = _index_shingles(
        words, config.shingle_words
    )
    shingles, frequencies = shingles[shingle_indices], frequencies[shingle_indices]
    set_sizes = np.bincount(text_indices, minlength=len(words.counts))
    # Prefix filtering: similar sets must share a shingle in their prefixes. Shingles unique to one text sort first.
    singleton_counts = np.bincount(
        text_indices[frequencies == 0], minlength=len(set_sizes)
    )
    prefix_sizes = set_sizes * (100 - config.percent) // 100 + 1 - singleton_counts
    shared_indices = np.flatnonzero(
        (frequencies > 0) & (prefix_sizes > 0)[text_indices]
    )
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], text_indices[shared_indices]))
    ]
    shared_sizes = np.bincount(text_indices[shared_indices], minlength=len(set_sizes))
    return {
        "size": set_sizes,
        "digest": [
            xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(sizes_to_offsets(set_sizes))
        ],
        "shared": to_list_array(
            shingles[shared_indices], sizes_to_offsets(shared_sizes)
        ),
        "prefix_size": np.clip(prefix_sizes, 0, shared_sizes),
    }


def build_shingle_sets(
    stages: StageStore, documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Stage one row per input row: ``doc_id``, its set's ``size`` and ``digest``, ``shared`` and ``prefix_size``.

    ``shared`` lists the hashes of shingles that also occur in other documents, rarest first. Any similar document
    contains one of the first ``prefix_size``. The list is empty when no match is possible, as for most documents.
    """

    def extract_shingles(words: Words) -> np.ndarray:
        shingles, _, shingle_indices = _index_shingles(words, config.shingle_words)
        return shingles[shingle_indices]

    def summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            words = Words.lowered(block["texts"].values)
            frequencies = decompress_counts(block["frequencies"].values)
            yield {
                "doc_id": block["doc_ids"].values,
                **_summarise_shingle_sets(words, frequencies, config),
            }

    blocks = Blocks.store(stages, documents)
    shingles_df = explode_ngrams(blocks, extract_shingles, blocks.shards)
    frequencies_df = stages.store(
        join_ngram_counts(
            shingles_df, count_ngrams(shingles_df, min_count=2), "frequencies"
        )
    )
    schema = (
        "doc_id long, size long, digest binary, shared array<long>, prefix_size int"
    )
    return stages.store(
        map_batches(
            blocks.rows.join(frequencies_df, "block_id", "left"),
            summarise_blocks,
            schema,
        )
    )
