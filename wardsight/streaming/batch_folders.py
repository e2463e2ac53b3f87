"""Append-only Parquet sinks with exactly-once semantics for streaming writes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardsight.sources.files import Folder
from wardsight.sources.journal import CommitLog
from wardsight.sources.key_blocks import KeyBlocks, read_partitions
from wardsight.sources.tables import replace_folder
from wardsight.streaming.runner import run_available_now


class BatchPartitionedTable:
    """A Parquet table with one ``batch=<id>`` partition per batch. A replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.location = location
        self._spark = spark
        self._schema = schema
        Folder(spark, location).create()

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` to the batch's partition and return the written data."""
        return replace_folder(
            rows.to(self._schema), f"{self.location}/batch={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all batches."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self.location)
            .select(self._schema.names)
        )


class BlockedBatches:
    """A table partitioned by batch and key block, so that key lookups from later batches can prune partitions."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, blocks: KeyBlocks
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._blocks = blocks
        self._journal = CommitLog(spark, f"{location}/_journal")

    @classmethod
    def copy_of(
        cls, rows: DataFrame, location: str, blocks: KeyBlocks
    ) -> "BlockedBatches":
        """Return a partitioned copy of ``rows``. Static data is copied once; a stream incrementally on each call."""
        table = cls(rows.sparkSession, location, rows.schema, blocks)
        if rows.isStreaming:
            run_available_now(rows, table.append, location)
        else:
            table.append(rows, 0)
        return table

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as a batch, unless that batch is already committed."""
        if all(record["batch"] != batch_id for record in self._journal.records()):
            self._journal.append(
                batch=batch_id,
                blocks=self._blocks.write(rows, f"{self._location}/batch={batch_id}"),
            )

    def near(self, keys_df: DataFrame, before: float = math.inf) -> DataFrame:
        """Read all rows in the key blocks covering ``keys_df``, from batches with an id less than ``before``."""
        target_blocks = self._blocks.touched(keys_df)
        partitions = (
            f"batch={record['batch']}/block={block}"
            for record in self._journal.records()
            if record["batch"] < before
            for block in target_blocks.intersection(record["blocks"])
        )
        return read_partitions(self._spark, self._location, partitions, self._schema)
