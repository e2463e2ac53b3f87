"""Helpers for plain Parquet tables and small job configuration tables."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardsight.schemas import INPUT_TABLES
from wardsight.session import (
    get_parallelism,
    run_in_parallel,
    get_shuffle_partitions,
    temporary_settings,
)

MAX_CONFIGURATION_ROWS = 50_000
ROWS_PER_TASK = 250_000

_ROWS_PER_RUN = 256


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_layers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the cleaned and raw encounter tables from ``data_dir``."""
    return read_input(spark, data_dir, "encounters"), read_input(
        spark, data_dir, "raw_encounters"
    )


def spread(
    scan_df: DataFrame, *keys: Column | str, splits_per_core: float = 0.25
) -> DataFrame:
    """Repartition a plain scan ahead of expensive per-row work, unless it already exceeds ``splits_per_core``.

    Without ``keys``, chunks of consecutive rows are partitioned by their position in the scan. Unlike a round-robin
    ``repartition``, this needs no sort to stay deterministic across task retries.
    """
    parallelism = get_parallelism(scan_df.sparkSession)
    if scan_df.rdd.getNumPartitions() > splits_per_core * parallelism:
        return scan_df
    chunk_id = F.floor(F.monotonically_increasing_id() / _ROWS_PER_RUN)
    return scan_df.repartition(parallelism, *(keys or [chunk_id]))


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[int]:
    """Yield a stored table's row count, and size scans and shuffles in the context to ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by compressed bytes, which for this data means many millions of rows per task. That is too many
    for operations that hold per-row state in memory. Settings are unchanged if the table already gets enough tasks.
    """
    spark, row_count = rows.sparkSession, rows.count()
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    settings = {
        "spark.sql.files.minPartitionNum": max(num_tasks, get_parallelism(spark)),
        "spark.sql.shuffle.partitions": max(num_tasks, get_shuffle_partitions(spark)),
        # Prevent AQE from coalescing the shuffle partitions again. A shuffled row takes about 32 bytes.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 * ROWS_PER_TASK,
    }
    with temporary_settings(
        spark,
        (
            settings
            if num_tasks > min(get_parallelism(spark), get_shuffle_partitions(spark))
            else {}
        ),
    ):
        yield row_count


def replace_folder(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire Parquet folder with ``rows``, and return a DataFrame that reads the written data."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        folder, "overwrite", list(partition_by)
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


def overwrite_tables(
    tables: Mapping[str, DataFrame], parent_folder: str
) -> dict[str, DataFrame]:
    """Overwrite ``<parent_folder>/<name>`` for each table, and return DataFrames that read the written data."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(replace_folder, df, f"{parent_folder}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_in_parallel(spark, *write_tasks), strict=True))


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size. Missing fields are null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def collect_configuration_rows(
    config_df: DataFrame, limit: int = MAX_CONFIGURATION_ROWS
) -> list[Row]:
    """Collect a configuration table, such as a list of columns or periods. Raise if it exceeds ``limit`` rows."""
    rows = config_df.head(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit} rows of ({', '.join(config_df.columns)})."
        )
    return rows


def collect_distinct_periods(rows: DataFrame, period: Column) -> list:
    """Collect the distinct months or quarters, ascending with null last. Their low cardinality makes this safe."""
    periods = [
        row[0] for row in collect_configuration_rows(rows.select(period).distinct())
    ]
    return sorted(
        periods, key=lambda period_start: (period_start is None, period_start)
    )
