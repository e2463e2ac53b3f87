"""Exact length-of-stay statistics per department, computed from a histogram rather than individual visits."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions.measures import total
from wardsight.operators.joins import LookupTable, union_by_name
from wardsight.operators.ordering import with_running_total
from wardsight.settings import DEFAULTS, UNKNOWN
from wardsight.sources.workspace import materialize

_QUANTILES = {"p25_days": 25, "median_days": 50, "p75_days": 75, "p90_days": 90}


def build_stay_histogram(visit_counts: DataFrame) -> DataFrame:
    """Sum ``visits`` by department and ``stay_days``, including null lengths of stay."""
    return visit_counts.groupBy("medical_specialty", "stay_days").agg(
        F.sum("visits").alias("visits")
    )


def compute_stay_distribution(visit_counts: DataFrame) -> DataFrame:
    """Compute bed days, nearest-rank quantiles and the number of stays above Q3 + 1.5 * IQR per department."""
    los = F.col("stay_days")
    histogram = materialize(build_stay_histogram(visit_counts).filter(los.isNotNull()))

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(F.col("running_total") * 100 >= F.col("group_total") * percent, los)
        )

    summary = (
        with_running_total(histogram, "medical_specialty", "stay_days", "visits")
        .groupBy("medical_specialty")
        .agg(
            F.sum("visits").alias("stay_count"),
            F.sum(los * F.col("visits")).alias("bed_days"),
            *(quantile(percent).alias(name) for name, percent in _QUANTILES.items()),
        )
    )
    upper_fence = F.col("p75_days") + 1.5 * (F.col("p75_days") - F.col("p25_days"))
    return (
        LookupTable(summary, "medical_specialty")
        .join(histogram, "inner")
        .groupBy(summary.columns)
        .agg(total("visits", los > upper_fence).alias("long_stay_count"))
    )


def _moment_aggregates(is_retained: Column) -> list[Column]:
    """Return histogram aggregates for the count, sum, sum of squares and maximum of the retained stays."""
    los = F.when(is_retained, F.col("stay_days"))
    return [
        total("visits", los.isNotNull()).alias("kept_stays"),
        F.sum(los * F.col("visits")).alias("kept_days"),
        F.sum(los * los * F.col("visits")).alias("kept_squares"),
        F.max(los).alias("longest_kept_days"),
    ]


def _is_outlier(los: Column, z_threshold: float) -> Column:
    """Check whether ``los`` is more than ``z_threshold`` standard deviations above the mean of the retained stays.

    The inequality is rearranged to avoid square roots and division, so rounding can't drop a stay that is exactly
    at the threshold.
    """
    stay_count = F.col("kept_stays")
    total_days = F.col("kept_days")
    scaled_deviation = stay_count * los - total_days
    scaled_variance = stay_count * F.col("kept_squares") - total_days * total_days
    return (
        (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
    ).eqNullSafe(True)


def compute_trimmed_mean_stays(
    visit_counts: DataFrame,
    min_visits: int = DEFAULTS.min_department_visits,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compute each eligible department's mean length of stay after iteratively removing high outliers.

    Departments leave the loop once they converge. Each iteration removes at least one stay from every remaining
    department, which guarantees termination.
    """
    histogram = materialize(
        build_stay_histogram(visit_counts.filter(F.col("medical_specialty") != UNKNOWN))
    )
    moments = (
        histogram.groupBy("medical_specialty")
        .agg(F.sum("visits").alias("total_visits"), *_moment_aggregates(F.lit(True)))
        .filter(F.col("total_visits") >= min_visits)
        .withColumn("all_stays", F.col("kept_stays"))
    )
    los = F.col("stay_days")
    max_retained_los = F.col("longest_kept_days")
    has_outlier = _is_outlier(max_retained_los, z_threshold)
    trimmed_aggregates = _moment_aggregates(
        (los <= max_retained_los) & ~_is_outlier(los, z_threshold)
    )
    converged = []
    for iteration in count():
        departments = LookupTable(
            moments, "medical_specialty", unsettled=F.count_if(has_outlier)
        )
        converged.append(
            departments.rows.filter(~has_outlier).withColumn(
                "trim_rounds", F.lit(iteration)
            )
        )
        if not departments.facts["unsettled"]:
            break
        unconverged = departments.join(histogram, "inner").filter(has_outlier)
        moments = unconverged.groupBy("medical_specialty", "all_stays").agg(
            *trimmed_aggregates
        )
    return union_by_name(converged).select(
        "medical_specialty",
        "trim_rounds",
        "kept_stays",
        (F.col("all_stays") - F.col("kept_stays")).alias("removed_stays"),
        F.try_divide("kept_days", "kept_stays").alias("trimmed_los_days"),
        "longest_kept_days",
    )
