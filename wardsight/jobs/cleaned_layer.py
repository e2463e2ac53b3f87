"""Build the cleaned layer: profile the raw data and select the required columns without modifying values."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from wardsight.operators import profiling
from wardsight.schemas import CLEANED, CLEANED_COLUMNS, CLEANED_TABLE, SOURCE_COLUMNS
from wardsight.session import (
    WIDE_ROW_SETTINGS,
    get_small_split_settings,
    temporary_settings,
)
from wardsight.sources.catalog import register_folder
from wardsight.sources.raw_layer import RawLayer
from wardsight.sources.tables import (
    collect_configuration_rows,
    replace_folder,
    overwrite_tables,
)
from wardsight.sources.workspace import staged

# Every refresh stages and writes all rows, which justifies a higher-compression codec than the default.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

# Staged data is always fully scanned, so skip the per-value cost of collecting Parquet statistics.
_NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}


def stage_raw_files(
    spark: SparkSession, raw: RawLayer, *extra_columns: str
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that stages the columns :func:`write_cleaned_layer` needs, plus ``extra_columns``.

    Raw files are parsed only here, so an unreadable file fails the run before any table is overwritten.
    """
    raw_df = raw.read(spark)
    selected_df = raw_df.select(
        *CLEANED_COLUMNS, *extra_columns, profiling.missing_columns(raw_df)
    )
    return staged(
        selected_df,
        WIDE_ROW_SETTINGS
        | _COMPRESSION_CONF
        | _NO_STATISTICS_OPTIONS
        | get_small_split_settings(spark),
    )


def write_cleaned_layer(
    staged_df: DataFrame, cleaned_folder: str, namespace: str
) -> str:
    """Overwrite ``<cleaned_folder>/encounters`` with the operational columns, register it and return the table name.

    The profile is written to ``<cleaned_folder>/_profile``. Profiling does not filter out any rows.
    """
    tables = {
        CLEANED_TABLE: staged_df.select(*CLEANED_COLUMNS),
        "_profile/missing_shares": profiling.missing_shares(staged_df),
        "_profile/numeric_ranges": profiling.numeric_ranges(staged_df),
        "_profile/repeated_ids": profiling.find_duplicate_keys(staged_df),
    }
    with temporary_settings(staged_df.sparkSession, _COMPRESSION_CONF):
        overwrite_tables(tables, cleaned_folder)
    table_folder = f"{cleaned_folder}/{CLEANED_TABLE}"
    return register_folder(
        staged_df.sparkSession, table_folder, namespace, CLEANED_TABLE, CLEANED
    ).table


def run_cleaning_job(
    spark: SparkSession, raw: RawLayer, cleaned_folder: str, namespace: str = "cleaned"
) -> str:
    """Build, profile and register the cleaned layer from all raw rows, and return the table name."""
    with stage_raw_files(spark, raw) as staged_df:
        return write_cleaned_layer(staged_df, cleaned_folder, namespace)


def prune_columns_by_profile(
    raw: DataFrame, output_folder: str, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Write all rows with only the columns selected by profiling, and return the keep/drop decision per column."""
    decisions = profiling.decide_columns_to_keep(profiling.column_profile(raw, columns))
    columns_to_keep = {
        row.column_name for row in collect_configuration_rows(decisions) if row.kept
    }
    with temporary_settings(raw.sparkSession, WIDE_ROW_SETTINGS):
        replace_folder(
            raw.select([name for name in columns if name in columns_to_keep]),
            output_folder,
        )
    return decisions
