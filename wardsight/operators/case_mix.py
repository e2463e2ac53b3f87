"""Visit metrics by department and case mix (admission type, age and insulin)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import percentage, total, weighted_mean
from wardsight.functions.values import (
    admission_label,
    department,
    is_readmitted_within_30_days,
)
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.operators.enrichment import enrich
from wardsight.operators.joins import broadcast_if_small
from wardsight.settings import DEFAULTS, UNKNOWN
from wardsight.sources.workspace import materialize

DIMENSIONS = ("medical_specialty", "admission_type", "age", "insulin")


def count_visits_by_case_mix(encounters: DataFrame, raw: DataFrame) -> DataFrame:
    """Run :func:`~wardsight.operators.cleaning.aggregate_visit_counts` with all ``DIMENSIONS`` among the keys."""
    counts = aggregate_visit_counts(
        enrich(encounters, raw), "admission_type_id", "age", "insulin"
    )
    return counts.withColumn("admission_type", admission_label()).drop(
        "admission_type_id"
    )


def aggregate_readmission_cells(encounters: DataFrame, raw: DataFrame) -> DataFrame:
    """Count ``visits`` and 30-day ``readmits`` per department, age and insulin."""
    return (
        enrich(encounters, raw)
        .groupBy(department().alias("medical_specialty"), "age", "insulin")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_readmitted_within_30_days()).alias("readmits"),
        )
    )


def build_drilldown_cube(counts: DataFrame) -> DataFrame:
    """Precompute metrics for each subset of the dimensions, so dashboards never re-aggregate a mean or a rate.

    ``grain`` has a 1 for each dimension in the subset, which distinguishes a null value from a rolled-up dimension.
    The cube is built from the output of :func:`count_visits_by_case_mix`, not from individual encounters.
    """
    grain = F.concat(*((1 - F.grouping(name)).cast("string") for name in DIMENSIONS))
    totals = counts.cube(*DIMENSIONS).agg(
        grain.alias("grain"),
        total("visits").alias("total_visits"),
        total("visits", is_readmitted_within_30_days()).alias("readmit_30_day_count"),
        weighted_mean("stay_days", "visits").alias("avg_los_days"),
    )
    rate = percentage("readmit_30_day_count", "total_visits").alias(
        "readmit_30_day_rate_pct"
    )
    return totals.select(
        "grain",
        *DIMENSIONS,
        "total_visits",
        "readmit_30_day_count",
        rate,
        "avg_los_days"
    )


def compute_standardised_readmissions(
    cells: DataFrame, min_visits: int = DEFAULTS.min_department_visits
) -> DataFrame:
    """Compare each department's observed readmissions with those expected from the overall rate of each cohort."""
    # Use a struct as the join key so cohorts with a null age still match.
    cells = materialize(cells.withColumn("cohort", F.struct("age", "insulin")))
    cohort_rates = cells.groupBy("cohort").agg(
        (F.sum("readmits") / F.sum("visits")).alias("share")
    )
    overall_rate = cells.agg(percentage(F.sum("readmits"), F.sum("visits"))).scalar()
    ratio = F.try_divide("observed_count", "expected_count")
    return (
        cells.filter(F.col("medical_specialty") != UNKNOWN)
        .join(broadcast_if_small(cohort_rates), "cohort")
        .groupBy("medical_specialty")
        .agg(
            F.sum("visits").alias("total_visits"),
            F.sum("readmits").alias("observed_count"),
            F.sum(F.col("visits") * F.col("share")).alias("expected_count"),
        )
        .filter(F.col("total_visits") >= min_visits)
        .withColumns(
            {"observed_to_expected": ratio, "adjusted_rate_pct": ratio * overall_rate}
        )
    )
