"""Case-mix-adjusted length of stay and readmission metrics for comparing hospitals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import percentage
from wardsight.functions.values import (
    department,
    is_readmitted_within_30_days,
    stay_days,
    trim_or_unknown,
)
from wardsight.operators.joins import LookupTable, broadcast_if_small, lookup_join
from wardsight.sources.workspace import materialize

_SUM_COLUMNS = ("visits", "readmits", "stays", "days")


def _get_encounter_sources(raw: DataFrame) -> DataFrame:
    """Return the latest upload id, age and insulin per encounter id in a single pass.

    Age and insulin are deduplicated with the same ordering as in the enrichment step.
    """
    latest = raw.groupBy("encounter_id").agg(
        F.max(F.struct("landed_at", "upload_id")).alias("delivery"),
        F.max(F.struct("landed_at", "age", "insulin")).alias("details"),
    )
    return latest.select(
        "encounter_id", "delivery.upload_id", "details.age", "details.insulin"
    )


def _cells(
    encounters: DataFrame, raw: DataFrame, upload_hospitals: DataFrame
) -> DataFrame:
    """Aggregate ``_SUM_COLUMNS`` by hospital and cohort. The cohort is a struct, so null ages still match in joins."""
    cohort = F.struct(department(), F.trim("age"), trim_or_unknown("insulin")).alias(
        "cohort"
    )
    by_upload = materialize(
        lookup_join(encounters, _get_encounter_sources(raw), "encounter_id")
        .groupBy("upload_id", cohort)
        .agg(
            F.count("*"),
            F.count_if(is_readmitted_within_30_days()),
            F.count(stay_days()),
            F.sum(stay_days()),
        )
        .toDF("upload_id", "cohort", *_SUM_COLUMNS)
    )
    joined = LookupTable(upload_hospitals.distinct(), "upload_id").join(by_upload)
    return materialize(
        joined.groupBy("hospital_id", "cohort").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
    )


def compute_standardised_hospital_metrics(
    encounters: DataFrame,
    raw: DataFrame,
    upload_hospitals: DataFrame,
    hospitals: DataFrame,
) -> DataFrame:
    """Compute each hospital's observed and expected average length of stay and 30-day readmissions.

    Expected values apply each cohort's overall averages to the hospital's case mix (indirect standardisation). A
    cohort is a combination of department, age and insulin status. Each visit is attributed to the hospital that
    uploaded its latest raw record, or to a null hospital if a lookup finds no match.
    """
    cohort_totals = _cells(encounters, raw, upload_hospitals)
    cohort_baselines = cohort_totals.groupBy("cohort").agg(
        (F.sum("readmits") / F.sum("visits")).alias("share"),
        F.try_divide(F.sum("days"), F.sum("stays")).alias("stay"),
    )
    overall_rate = cohort_totals.agg(
        percentage(F.sum("readmits"), F.sum("visits"))
    ).scalar()
    ratio = F.try_divide("observed_count", "expected_count")
    metrics = (
        cohort_totals.join(broadcast_if_small(cohort_baselines), "cohort")
        .groupBy("hospital_id")
        .agg(
            F.sum("visits").alias("total_visits"),
            F.try_divide(F.sum("days"), F.sum("stays")).alias("avg_los_days"),
            F.try_divide(F.sum(F.col("stays") * F.col("stay")), F.sum("stays")).alias(
                "expected_los_days"
            ),
            F.sum("readmits").alias("observed_count"),
            F.sum(F.col("visits") * F.col("share")).alias("expected_count"),
        )
        .withColumns(
            {"observed_to_expected": ratio, "adjusted_rate_pct": ratio * overall_rate}
        )
    )
    metrics_with_names = metrics.join(hospitals.hint("merge"), "hospital_id", "left")
    return metrics_with_names.select(
        "hospital_id", "hospital_name", *metrics.columns[1:]
    )
