"""Visit counts by discharge month and department, partitioned by month so late data rewrites only affected months.

Each delivery is aggregated once, and its counts are stored by delivery and month. Partitions are rebuilt from
those counts, so previously processed raw rows are never reread.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.functions.periods import period_start
from wardsight.functions.values import department, is_readmitted_within_30_days
from wardsight.sources.tables import collect_distinct_periods, replace_folder

_COUNT_COLUMNS = ("total_visits", "readmit_30_day_count", "late_visits")
_COLUMN_TYPES = {
    "discharge_month": "date",
    "medical_specialty": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "rewritten": "boolean",
}


def is_late(late_from: date) -> Column:
    """Check whether a raw row landed on or after ``late_from``."""
    return F.col("landed_at").cast("date") >= late_from


def _in_months(months: list[date | None]) -> Column:
    month = F.col("discharge_month")
    return F.when(month.isNull(), None in months).otherwise(
        month.isin(list(filter(None, months)))
    )


def upsert_delivery(
    raw: DataFrame, folder: str, delivery: str, late_from: date
) -> list[date | None]:
    """Aggregate a delivery, overwrite the affected partitions and return their months, which may include null.

    An existing delivery with the same name is replaced, so reruns are idempotent. Other partitions are neither
    read nor modified.
    """
    month = F.col("discharge_month")
    counts = raw.groupBy(
        period_start("discharged_at", "month").alias("discharge_month"),
        department().alias("medical_specialty"),
    ).agg(
        F.count("*").alias("total_visits"),
        F.count_if(is_readmitted_within_30_days()).alias("readmit_30_day_count"),
        F.count_if(is_late(late_from)).alias("late_visits"),
    )
    counts_folder = f"{folder}/_counts/deliveries"
    months = collect_distinct_periods(
        replace_folder(
            counts, f"{counts_folder}/delivery={delivery}", "discharge_month"
        ),
        month,
    )
    affected_df = (
        raw.sparkSession.read.schema(counts.schema)
        .parquet(counts_folder)
        .filter(_in_months(months))
    )
    monthly_df = affected_df.groupBy(month, "medical_specialty").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    has_late_rows = _in_months(
        collect_distinct_periods(affected_df.filter(F.col("late_visits") > 0), month)
    )
    writer = monthly_df.withColumn("rewritten", has_late_rows).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder, "overwrite", "discharge_month")
    return months


def read_monthly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monthly visits table. ``rewritten`` flags months that contain late-arriving rows."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _COLUMN_TYPES.items()
    )
    return spark.read.schema(schema).parquet(folder).select(*_COLUMN_TYPES)
