"""Monthly profiling of the raw layer, with each month's data drift measured against all prior months."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from wardsight.functions.measures import total
from wardsight.functions.periods import period_start
from wardsight.operators.profiling import count_values
from wardsight.schemas import ID_COLUMNS, SOURCE_COLUMNS, struct_of
from wardsight.sources.journal import CommitLog
from wardsight.sources.tables import bounded_tasks, spread

MONITORED_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name not in ID_COLUMNS)

_REPORT_SCHEMA = struct_of(
    landed_month=DateType(),
    column_name=StringType(),
    **dict.fromkeys(
        ("total_rows", "earlier_rows", "new_values", "new_value_rows"), LongType()
    ),
    drift=DoubleType(),
)


def _compute_drift(profiles: DataFrame) -> DataFrame:
    """Compute each column's total variation distance between a month and all prior months.

    Both windows hold one row per month. Both distributions sum to 1, so half the total absolute difference equals
    the sum of the positive differences.
    """
    count = F.col("value_count")
    keys = ["landed_month", "column_name"]
    month_window = Window.orderBy("landed_month")
    monthly_totals = profiles.groupBy(keys).agg(F.sum(count).alias("total_rows"))
    prior_rows = F.sum("total_rows").over(
        month_window.partitionBy("column_name")
    ) - F.col("total_rows")
    prior_count = (
        F.sum(count).over(month_window.partitionBy("column_name", "value_text")) - count
    )
    share_delta = count / F.col("total_rows") - F.try_divide("earlier", "earlier_rows")
    return (
        profiles.withColumn("earlier", prior_count)
        .join(F.broadcast(monthly_totals.withColumn("earlier_rows", prior_rows)), keys)
        .groupBy(*keys, "total_rows", "earlier_rows")
        .agg(
            F.count_if(F.col("earlier") == 0).alias("new_values"),
            total("value_count", F.col("earlier") == 0).alias("new_value_rows"),
            F.sum((share_delta + F.abs(share_delta)) / 2).alias("drift"),
        )
    )


def update_drift_report(
    raw: DataFrame, folder: str, until: date | None = None
) -> DataFrame:
    """Profile the months landed since the last run, compare them with the stored profiles and return the report.

    ``drift`` is the fraction of a column's values that would have to change for the month to match the combined
    distribution of all prior months. Scheduled runs pass today's date as ``until`` to exclude the incomplete current
    month. The high-water mark is committed last, so an interrupted run is safe to retry.
    """
    spark = raw.sparkSession
    commit_log = CommitLog(spark, f"{folder}/_runs")
    month = F.col("landed_month")
    is_pending = month < F.trunc(F.lit(until), "month") if until else F.lit(True)
    for last_run in commit_log.records()[-1:]:
        is_pending &= month > F.lit(last_run["last_month"]).cast("date")

    def overwrite_partitions(df: DataFrame, name: str) -> DataFrame:
        df.write.option("partitionOverwriteMode", "dynamic").parquet(
            f"{folder}/{name}", "overwrite", "landed_month"
        )
        return (
            spark.read.schema(df.schema).parquet(f"{folder}/{name}").select(df.columns)
        )

    pending = (
        spread(raw)
        .withColumn("landed_month", period_start("landed_at", "month"))
        .filter(is_pending)
    )
    with bounded_tasks(pending):
        profiles = overwrite_partitions(
            count_values(pending, MONITORED_COLUMNS, "landed_month"), "profiles"
        )
    report = overwrite_partitions(
        _compute_drift(profiles).filter(is_pending).to(_REPORT_SCHEMA), "report"
    )
    if last_month := report.agg(F.max(month).cast("string")).first()[0]:
        commit_log.append(last_month=last_month)
    return report
