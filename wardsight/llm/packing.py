"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hashed into groups of bounded size, and each group is packed independently. A document is split only if
it exceeds the sequence length. Spark sorts each group's pieces by length, so they are packed in one streaming pass.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight.llm.batches import Columns, map_batches
from wardsight.llm.token_ids import ID_TYPE, Vocabulary, with_token_ids

SEQUENCE_LENGTH = 4096
GROUP_BYTES = 4 * 2**20


class TournamentTree:
    """Equal-capacity bins. Each node stores the maximum free space in its subtree, so first fit takes O(log n)."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def _replay(self, node: int) -> None:
        self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves *= 2
        self._room = [0] * self._leaves + bins
        for node in range(self._leaves - 1, 0, -1):
            self._replay(node)

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin with enough space. Return the bin index and the item's offset within it."""
        if size > self._capacity:
            raise ValueError(
                f"An item of {size} doesn't fit into a bin of {self._capacity}."
            )
        if self._room[1] < size:
            self._double()
        leaf = 1
        while leaf < self._leaves:
            leaf = 2 * leaf if self._room[2 * leaf] >= size else 2 * leaf + 1
        offset = self._capacity - self._room[leaf]
        self._room[leaf] -= size
        node = leaf
        while node := node // 2:
            self._replay(node)
        return leaf - self._leaves, offset


def _pieces(tokenized: DataFrame, sequence_length: int) -> DataFrame:
    bytes_per_id = ID_TYPE.itemsize
    with_counts = tokenized.withColumn(
        "doc_tokens", (F.octet_length("ids") / bytes_per_id).cast("long")
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(sequence_length))
    return with_counts.withColumn("start", F.explode(starts)).withColumns(
        {
            "length": F.least(
                F.col("doc_tokens") - F.col("start"), F.lit(sequence_length)
            ),
            "ids": F.substring(
                "ids",
                (bytes_per_id * F.col("start") + 1).cast("int"),
                bytes_per_id * sequence_length,
            ),
        }
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output has ``doc_id``, ``doc_tokens``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``; other
    columns are dropped. Every token belongs to exactly one piece, and a sequence's pieces are contiguous from offset
    0. A null or empty text yields only the end token. Duplicate rows are each packed, and ``doc_id`` may be null.
    Pieces of equal length are ordered by ``doc_id`` and ``start``. Sequence ids are unique but not consecutive.

    Groups hold about ``group_bytes`` of text. They are assigned by a hash of id and text, so documents from one
    source and copies of one text are spread across all groups, and task retries are deterministic.
    """
    total_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 1
    )
    group = F.pmod(
        F.xxhash64("doc_id", "text", F.lit(seed)), math.ceil(total_bytes / group_bytes)
    )
    tokenized = with_token_ids(
        documents.select("doc_id", "text", group.alias("group")), vocabulary
    ).drop("text")
    pieces = _pieces(tokenized, sequence_length)
    sorted_df = pieces.repartition("group").sortWithinPartitions(
        "group", F.desc("length"), "doc_id", "start", "ids"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_group, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group_id, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group_id != current_group:
                    current_group = group_id
                    bins = TournamentTree(sequence_length)
                bin_index, offset = bins.place(length)
                sequence_ids.append(group_id << 32 | bin_index)
                offsets.append(offset)
            yield dict(
                zip(batch.column_names, batch.columns),
                sequence_id=sequence_ids,
                offset=offsets,
            )

    schema = StructType(
        [
            *pieces.drop("group").schema,
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    return map_batches(sorted_df, pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``ids``, piece start ``offsets`` and ``n_tokens``.

    A sequence is padded to ``sequence_length`` unless its token count is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little").hex()), pad_length)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return grouped.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
        "n_tokens",
    )
