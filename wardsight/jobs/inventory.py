"""Column inventory of catalog tables, which verifies that they are readable by name and reports schema changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.functions.literals import struct_array
from wardsight.operators.joins import union_by_name
from wardsight.sources.catalog import Registration, quoted


def _describe_table(
    spark: SparkSession, layer: str, registration: Registration
) -> DataFrame:
    df = spark.table(registration.table)
    column_metadata = struct_array(
        (
            {"name": name, "type": data_type, "is_new": name in registration.added}
            for name, data_type in df.dtypes
        ),
        "name string, type string, is_new boolean",
    )
    non_null_counts = F.array(*(F.count(quoted(name)) for name in df.columns))
    return (
        df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("*", F.posexplode(column_metadata).alias("position", "column"))
        .select(
            F.lit(registration.name).alias("table_name"),
            F.col("column.name").alias("column_name"),
            F.lit(layer).alias("layer"),
            F.col("column.type").alias("data_type"),
            "row_count",
            F.get("filled", "position").alias("filled_count"),
            "column.is_new",
        )
    )


def build_column_inventory(
    spark: SparkSession, registrations: Mapping[str, Sequence[Registration]]
) -> DataFrame:
    """Return one row per column of each registered table: its type, row and non-null counts, and whether it is new."""
    return union_by_name(
        _describe_table(spark, layer, table)
        for layer, tables in registrations.items()
        for table in tables
    )
