"""Time-based metrics: monthly readmission rates, bed occupancy and late-arriving data.

These use the raw layer, the only one with timestamps. Records are deduplicated by encounter, and only encounters
with a discharge time can be dated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsight.functions.measures import percentage
from wardsight.functions.periods import admission_day, period_start
from wardsight.functions.values import department, is_readmitted_within_30_days
from wardsight.operators.enrichment import get_latest_records
from wardsight.settings import DEFAULTS, UNKNOWN

# Standard minimum expected count for the normal approximation to the binomial distribution.
MIN_EXPECTED_OUTCOMES = 5


def _get_latest_stays(raw: DataFrame, column: str) -> DataFrame:
    latest = get_latest_records(raw, "discharged_at", "medical_specialty", column)
    return latest.withColumn("medical_specialty", department())


def build_monthly_control_chart(
    raw: DataFrame,
    min_visits: int = DEFAULTS.min_department_visits,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Build a control chart of each eligible department's 30-day readmission rate by discharge month.

    ``signal`` is ``high`` or ``low`` if a month is more than ``z_threshold`` standard deviations from the
    department's overall rate, which is unlikely by chance, and ``stable`` otherwise. It is ``too_few`` if the normal
    approximation doesn't hold: fewer than ``MIN_EXPECTED_OUTCOMES`` readmissions or non-readmissions are expected.
    """
    # The window runs after aggregation, so each partition has one row per month rather than per visit.
    department_window = Window.partitionBy("medical_specialty")
    visits = F.col("total_visits")
    readmits = F.col("readmit_30_day_count")
    baseline_rate = F.col("usual_share")
    z_score = F.try_divide(
        readmits - visits * baseline_rate,
        F.sqrt(visits * baseline_rate * (1 - baseline_rate)),
    )
    signal = (
        F.when(
            visits * F.least(baseline_rate, 1 - baseline_rate) < MIN_EXPECTED_OUTCOMES,
            "too_few",
        )
        .when(z_score > z_threshold, "high")
        .when(z_score < -z_threshold, "low")
        .otherwise("stable")
    )
    return (
        _get_latest_stays(raw, "readmitted")
        .filter(
            F.col("discharged_at").isNotNull() & (F.col("medical_specialty") != UNKNOWN)
        )
        .groupBy(
            "medical_specialty",
            period_start("discharged_at", "month").alias("discharge_month"),
        )
        .agg(
            F.count("*").alias("total_visits"),
            F.count_if(is_readmitted_within_30_days()).alias("readmit_30_day_count"),
        )
        .withColumn("all_visits", F.sum(visits).over(department_window))
        .withColumn(
            "usual_share", F.sum(readmits).over(department_window) / F.col("all_visits")
        )
        .filter(F.col("all_visits") >= min_visits)
        .select(
            "medical_specialty",
            "discharge_month",
            visits,
            readmits,
            percentage(readmits, visits).alias("readmit_30_day_rate_pct"),
            (baseline_rate * 100).alias("usual_rate_pct"),
            z_score.alias("z_score"),
            signal.alias("signal"),
        )
    )


def compute_peak_occupancy(raw: DataFrame) -> DataFrame:
    """Compute each department's stay count, bed nights, peak occupancy and earliest peak night.

    Each stay emits a +1 event at admission and a -1 event at discharge. Events are aggregated by day before the
    running sum, so window partitions are bounded by the number of days rather than stays. Stays without an overnight
    are ignored. Stays with no admission date count only towards ``undated_stays``.
    """
    admission_date = F.col("admitted_on")
    discharge_date = F.col("discharged_at").cast("date")
    nights = F.date_diff(discharge_date, admission_date)

    def build_event(
        day: Column, bed_delta: int, bed_nights: Column | int = 0
    ) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(bed_delta).alias("beds"),
            F.lit(bed_nights).alias("nights"),
        )

    events = F.when(admission_date.isNull(), F.array(build_event(admission_date, 0)))
    events = events.when(
        nights > 0,
        F.array(
            build_event(admission_date, 1, nights), build_event(discharge_date, -1)
        ),
    )
    peak_sort_key = F.struct(-F.col("occupied"), "day")
    return (
        _get_latest_stays(raw, "time_in_hospital")
        .withColumn("admitted_on", admission_day())
        .select("medical_specialty", F.inline(events))
        .groupBy("medical_specialty", "day")
        .agg(
            F.count_if(F.col("beds") > 0).alias("stays"),
            F.count_if(F.col("beds") == 0).alias("undated"),
            F.sum("beds").alias("beds"),
            F.sum("nights").alias("nights"),
        )
        .withColumn(
            "occupied",
            F.sum("beds").over(Window.partitionBy("medical_specialty").orderBy("day")),
        )
        .groupBy("medical_specialty")
        .agg(
            F.sum("stays").alias("stay_count"),
            F.sum("nights").alias("bed_nights"),
            F.max("occupied").alias("peak_beds"),
            F.min_by("day", peak_sort_key).alias("peak_night"),
            F.sum("undated").alias("undated_stays"),
        )
    )


def compute_landing_delays(
    raw: DataFrame, threshold_days: Sequence[int] = (7, 14, 30)
) -> DataFrame:
    """Compute, per discharge month, the share of encounters first landed within each threshold and the maximum delay.

    This shows how long to wait for late-arriving data before treating a month's KPIs as final.
    """
    delay_days = F.date_diff(
        F.col("first.landed_at").cast("date"), F.col("first.discharged_at").cast("date")
    )

    def share_within(max_days: int) -> Column:
        return F.avg((delay_days <= max_days).cast("int")).alias(
            f"share_within_{max_days}_days"
        )

    return (
        raw.filter(F.col("discharged_at").isNotNull())
        .groupBy("encounter_id")
        .agg(F.min(F.struct("landed_at", "discharged_at")).alias("first"))
        .groupBy(period_start("first.discharged_at", "month").alias("discharge_month"))
        .agg(
            F.count("*").alias("encounters"),
            *map(share_within, threshold_days),
            F.max(delay_days).alias("longest_delay_days"),
        )
    )
