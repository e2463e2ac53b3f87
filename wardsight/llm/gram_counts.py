"""Build a hash-partitioned table of corpus-wide n-gram counts and join it to the documents' n-grams.

With several n-grams per word, one row per n-gram would be many times the size of the corpus. Instead, documents are
grouped into blocks, and each block's distinct n-grams are shuffled as one packed row per shard (hash range). This also
pre-aggregates frequent n-grams before the shuffle. Joined counts are returned in hash order, so they need no keys.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.llm.batches import (
    Columns,
    flatten_bytes,
    map_batches,
    run_start_mask,
    iter_slices,
    to_binary_array,
)
from wardsight.llm.staging import StageStore
from wardsight.llm.words import Words, count_words
from wardsight.session import get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20
WORDS_PER_SHARD = 500_000


@dataclass(frozen=True)
class Blocks:
    """Materialized document blocks and their total word count.

    ``rows`` has one row per block, with a ``block_id`` and the array columns ``doc_ids`` and ``texts``.
    """

    rows: DataFrame
    n_words: int

    @classmethod
    def store(cls, stages: StageStore, documents: DataFrame) -> "Blocks":
        """Pack adjacent documents into blocks and materialize them, without a shuffle."""
        block_size = BLOCK_BYTES

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_slices(batch["text"], block_size)
            ):
                doc_ids, texts = (
                    pa.ListArray.from_arrays([0, len(chunk)], column)
                    for column in chunk.columns
                )
                yield {
                    "doc_ids": doc_ids,
                    "texts": texts,
                    "n_words": [count_words(chunk["text"])],
                }

        inputs = documents.select(F.col("doc_id").cast("long"), "text")
        blocks = map_batches(
            inputs,
            pack_blocks,
            "doc_ids array<long>, texts array<string>, n_words long",
        )
        return cls(
            *stages.measure(
                blocks.withColumn("block_id", F.monotonically_increasing_id()),
                F.col("n_words"),
            )
        )

    @property
    def shards(self) -> int:
        """The number of shards needed to bound the shard size and use all shuffle partitions."""
        return max(
            math.ceil(self.n_words / WORDS_PER_SHARD),
            2 * get_shuffle_partitions(self.rows.sparkSession),
        )


def _compress_counts(counts: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(counts[start:end]) for start, end in pairwise(offsets)]


def decompress_counts(compressed: pa.Array | None) -> np.ndarray:
    """Decompress and concatenate packed counts. ``None`` (a block without words) yields an empty array."""
    chunks = [] if compressed is None else compressed.to_pylist()
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, chunks)), np.int64
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Iterate over the blocks in ``batches``, each as a dict of column name to Arrow scalar."""
    return (
        {name: batch[name][row] for name in batch.column_names}
        for batch in batches
        for row in range(len(batch))
    )


def explode_ngrams(
    blocks: Blocks, hash_ngrams: Callable[[Words], np.ndarray], n_shards: int
) -> DataFrame:
    """Return one row per ``shard`` and ``block_id`` with its distinct n-gram hashes (``grams``) and their ``counts``.

    ``hash_ngrams`` takes ASCII-lowercased words and returns a non-negative hash for each n-gram to be counted.
    """

    def shard_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            hashes, counts = np.unique(
                hash_ngrams(Words.lowered(block["texts"].values)), return_counts=True
            )
            shard_ids = (hashes >> 32) * n_shards >> 31
            offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(hashes))
            yield {
                "shard": shard_ids[offsets[:-1]],
                "block_id": pa.repeat(block["block_id"], len(offsets) - 1),
                "grams": to_binary_array(hashes, offsets),
                "counts": _compress_counts(counts, offsets),
            }

    schema = "shard long, block_id long, grams binary, counts binary"
    return map_batches(
        blocks.rows.select("block_id", "texts"), shard_ngrams, schema
    ).repartition("shard")


def count_ngrams(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Return ``shard``, ``gram`` and corpus-wide ``count`` for n-grams that occur at least ``min_count`` times."""

    def sum_counts(shard: pa.Table) -> pa.Table:
        hashes, inverse = np.unique(
            flatten_bytes(shard["grams"].combine_chunks())[0].view(np.int64),
            return_inverse=True,
        )
        counts = np.bincount(inverse, decompress_counts(shard["counts"])).astype(
            np.int64
        )
        is_frequent = counts >= min_count
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], is_frequent.sum()),
                "gram": hashes[is_frequent],
                "count": counts[is_frequent],
            }
        )

    return ngrams.groupBy("shard").applyInArrow(
        sum_counts, "shard long, gram long, count long"
    )


def join_ngram_counts(
    ngrams: DataFrame, ngram_counts: DataFrame, output_col: str
) -> DataFrame:
    """Look up each block's distinct n-grams in ``ngram_counts``, using zero for missing n-grams.

    The result has one row per ``block_id``, with the packed counts in ``output_col``.
    """

    def join_shard(shard_ngrams: pa.Table, shard_counts: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(shard_ngrams["grams"].combine_chunks())
        indices = pc.index_in(
            data.view(np.int64), shard_counts["gram"].combine_chunks()
        )
        counts = shard_counts["count"].take(indices).fill_null(0).to_numpy()
        packed = pa.array(
            _compress_counts(counts, offsets // counts.itemsize), pa.binary()
        )
        return shard_ngrams.select(["block_id", "shard"]).append_column(
            "counts", packed
        )

    cogrouped = ngrams.groupBy("shard").cogroup(ngram_counts.groupBy("shard"))
    joined = cogrouped.applyInArrow(
        join_shard, "block_id long, shard long, counts binary"
    )
    sorted_shards = F.array_sort(F.collect_list(F.struct("shard", "counts")))
    return joined.groupBy("block_id").agg(sorted_shards["counts"].alias(output_col))
