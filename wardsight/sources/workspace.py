"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardsight.session import is_local_mode, temporary_settings
from wardsight.sources.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _local_folder(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="wardsight-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _local_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so that downstream steps can reuse it without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Return the result of :func:`materialize` along with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@contextmanager
def staged(
    rows: DataFrame, settings: Mapping[str, str | int] | None = None
) -> Iterator[DataFrame]:
    """Stage a DataFrame as temporary Parquet files and yield a DataFrame that reads them.

    Prefer this to :func:`materialize` for results as large as the input: Parquet is compact and supports column
    pruning. The files are deleted on exit, so derived results must be written inside the ``with`` block. Any session
    ``settings`` apply while ``rows`` is computed.
    """
    spark = rows.sparkSession
    with Folder(spark, shared_folder(spark)).temporary_subfolder() as staging_dir:
        with temporary_settings(spark, settings or {}):
            rows.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")
