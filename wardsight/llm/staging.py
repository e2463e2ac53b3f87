"""Staging tables for multi-step operators, stored as Parquet in the shared folder."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardsight.session import temporary_settings
from wardsight.sources.files import Folder
from wardsight.sources.workspace import shared_folder

_STAGE_CONF = {
    # A step's shuffle files are never read again once its output is staged.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both sides of a join between staged tables read directly from a shuffle, so AQE can split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Disable auto-broadcast: these tables are many times larger than their compressed size suggests.
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 * 2**20,
}

# A single row can be several megabytes, so the writer must check the row group size from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


class StageStore:
    """Checkpoints each step's result to truncate lineage, so losing an executor only reruns its active tasks."""

    def __init__(self, folder: str):
        self._folder = folder

    def store(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once, write it to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.options(**_WRITE_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def measure(
        self, df: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Stage ``df`` and return it with its row count, or the sum of ``metric`` if given, in a single pass."""
        observation = Observation()
        total = F.count("*") if metric is None else F.sum(metric.cast("long"))
        staged_df = self.store(df.observe(observation, total.alias("total")))
        return staged_df, observation.get["total"] or 0


@contextmanager
def staging(spark: SparkSession) -> Iterator[StageStore]:
    """Yield a store whose tables are deleted on exit. Derived DataFrames must be materialized inside the block."""
    with Folder(
        spark, shared_folder(spark)
    ).temporary_subfolder() as folder, temporary_settings(spark, _STAGE_CONF):
        yield StageStore(folder)


def join_stored_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join a stored table that is unique on ``key``, overwriting columns of ``df`` with the same names."""
    temp_key = f"key_{uuid.uuid4().hex}"
    lookup_df = lookup_df.withColumnRenamed("key", temp_key)
    return (
        df.drop(*lookup_df.columns)
        .join(lookup_df.hint("merge"), join_key == F.col(temp_key), "left")
        .drop(temp_key)
    )
