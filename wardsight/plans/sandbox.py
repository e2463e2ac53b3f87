"""Isolated folders and namespaces for each run of a query that writes data."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardsight.lake import Lake
from wardsight.schemas import CLEANED_TABLE
from wardsight.sources.catalog import Layers, create_namespace, register_folder
from wardsight.sources.raw_layer import RawLayer, export_raw_csv
from wardsight.sources.tables import read_input, replace_folder
from wardsight.sources.workspace import work_folder


def create_layers(spark: SparkSession) -> Layers:
    """Create empty cleaned and curated layers, with namespaces in the work folder rather than the warehouse."""
    folder = work_folder(spark, "layers")
    suffix = uuid.uuid4().hex[:12]
    layers = Layers(
        f"{folder}/cleaned",
        f"{folder}/curated",
        f"cleaned_{suffix}",
        f"curated_{suffix}",
    )
    for namespace in (layers.cleaned_namespace, layers.curated_namespace):
        create_namespace(spark, namespace, f"{folder}/{namespace}.db")
    return layers


def create_lake(spark: SparkSession, raw: RawLayer) -> Lake:
    """Create a lake with the given raw layer and empty cleaned and curated layers."""
    return Lake(spark, work_folder(spark, "lake"), raw, create_layers(spark))


def register_encounters(spark: SparkSession, data_dir: str, layers: Layers) -> str:
    """Register the stored encounters as the cleaned table, and return its name."""
    return register_folder(
        spark, f"{data_dir}/encounters.parquet", layers.cleaned_namespace, CLEANED_TABLE
    ).table


def write_raw_as_csv(spark: SparkSession, data_dir: str) -> RawLayer:
    """Export the raw table as CSV for the jobs to read. The files are temporary, so compression favours speed."""
    raw = read_input(spark, data_dir, "raw_encounters")
    return export_raw_csv(
        raw, work_folder(spark, "raw"), compressed=True, level="BEST_SPEED"
    )


def register_curated_table(df: DataFrame, table_name: str) -> DataFrame:
    """Write and register a curated table, then read it back through the catalog as an analyst would."""
    spark = df.sparkSession
    layers = create_layers(spark)
    folder = f"{layers.curated_folder}/{table_name}"
    written_df = replace_folder(df, folder)
    return spark.table(
        register_folder(
            spark, folder, layers.curated_namespace, table_name, written_df.schema
        ).table
    )
