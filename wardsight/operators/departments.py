"""Department-level KPIs, computed from the output of :func:`~wardsight.operators.cleaning.aggregate_visit_counts`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.functions import measures
from wardsight.functions.values import is_readmitted, is_readmitted_within_30_days
from wardsight.operators.joins import broadcast_if_small, lookup_join
from wardsight.settings import DEFAULTS, UNKNOWN, KpiSettings
from wardsight.sources.workspace import materialize


def stay_by_department(tally: DataFrame) -> DataFrame:
    """Return the average length of stay and visit count per department, including ``Unknown``.

    Visits with a null length of stay are included in the visit count.
    """
    return tally.groupBy("medical_specialty").agg(
        F.round(measures.weighted_mean("stay_days", "visits"), 2).alias(
            "avg_length_of_stay_days"
        ),
        measures.total("visits").alias("total_visits"),
    )


def compute_department_metrics(
    tally: DataFrame, min_visits: int = DEFAULTS.min_department_visits
) -> DataFrame:
    """Compute visits, average length of stay and readmissions for known departments with at least ``min_visits``."""
    return (
        tally.filter(F.col("medical_specialty") != UNKNOWN)
        .groupBy("medical_specialty")
        .agg(
            measures.total("visits").alias("total_visits"),
            F.round(measures.weighted_mean("stay_days", "visits"), 2).alias(
                "avg_los_days"
            ),
            measures.total("visits", is_readmitted_within_30_days()).alias(
                "readmit_30_day_count"
            ),
            measures.total("visits", is_readmitted()).alias("any_readmit_count"),
        )
        .filter(F.col("total_visits") >= min_visits)
        .withColumns(
            {
                "readmit_30_day_rate_pct": measures.rate_pct(
                    "readmit_30_day_count", "total_visits"
                ),
                "any_readmit_rate_pct": measures.rate_pct(
                    "any_readmit_count", "total_visits"
                ),
            }
        )
    )


def with_efficiency_score(
    metrics: DataFrame, stay_weight: float = DEFAULTS.stay_weight
) -> DataFrame:
    """Add a relative 0-100 efficiency score based on the rounded average length of stay and 30-day readmission rate.

    The score is null if the length of stay is missing or either metric is constant across departments.
    The bounds come from a scalar subquery that reuses the visit count shuffle, so the encounters are scanned once.
    """
    avg_los = F.col("avg_los_days")
    rate = F.col("readmit_30_day_rate_pct")
    bounds = metrics.agg(measures.score_bounds(avg_los, rate)).scalar()
    score = F.round(
        measures.compute_efficiency_score(avg_los, rate, F.col("bounds"), stay_weight),
        1,
    )
    return metrics.withColumn("bounds", bounds).select(
        *metrics.columns, score.alias("efficiency_score")
    )


def department_scorecard(
    tally: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Build the curated department table: :func:`compute_department_metrics` plus an efficiency score."""
    return with_efficiency_score(
        compute_department_metrics(tally, settings.min_department_visits),
        settings.stay_weight,
    )


def build_scorecards_by_setting(
    tally: DataFrame, settings_table: DataFrame
) -> DataFrame:
    """Build the department report for each stored parameter set, including the parameters as columns.

    The encounters are aggregated once. Each setting then filters the departments and normalizes over that subset.
    """
    avg_los = F.col("avg_los_days")
    rate = F.col("readmit_30_day_rate_pct")
    visits = F.col("total_visits")
    metrics = (
        materialize(compute_department_metrics(tally, min_visits=0))
        .select("medical_specialty", visits, avg_los, rate)
        .join(
            broadcast_if_small(settings_table), visits >= F.col("min_department_visits")
        )
    )
    bounds_per_setting = metrics.groupBy("setting_name").agg(
        measures.score_bounds(avg_los, rate).alias("bounds")
    )
    score = F.round(
        measures.compute_efficiency_score(
            avg_los, rate, F.col("bounds"), F.col("stay_weight")
        ),
        1,
    )
    return (
        metrics.filter(visits >= F.col("min_report_visits"))
        .join(broadcast_if_small(bounds_per_setting), "setting_name")
        .select(
            *settings_table.columns,
            "medical_specialty",
            visits,
            avg_los,
            rate,
            score.alias("efficiency_score"),
            measures.efficiency_band(
                score, F.col("high_cut"), F.col("medium_cut")
            ).alias("efficiency_band"),
            measures.excess_readmissions(
                rate, F.col("benchmark_rate_pct"), visits
            ).alias("excess_readmissions"),
        )
    )


def compute_rate_intervals(
    metrics: DataFrame,
    benchmark_rate_pct: float = DEFAULTS.benchmark_rate_pct,
    z: float = 1.96,
) -> DataFrame:
    """Compute the Wilson confidence interval of each 30-day readmission rate and compare it with the benchmark."""
    lower, upper = measures.wilson_interval(
        F.col("readmit_30_day_count"), F.col("total_visits"), z
    )
    verdict = (
        F.when(lower > benchmark_rate_pct, "above")
        .when(upper < benchmark_rate_pct, "below")
        .otherwise("unclear")
    )
    return metrics.select(
        "medical_specialty",
        "total_visits",
        "readmit_30_day_count",
        lower.alias("lower_pct"),
        upper.alias("upper_pct"),
        verdict.alias("verdict"),
    )


def find_spelling_variants(tally: DataFrame) -> DataFrame:
    """Find department names that differ from the most frequent spelling (``usual_name``) only in case or whitespace.

    The KPIs do not normalize names, so each variant counts as a separate department and the canonical one is
    undercounted.
    """
    normalized = F.lower(F.regexp_replace("medical_specialty", r"[\s\p{Z}]", ""))
    name_counts = materialize(
        tally.groupBy("medical_specialty")
        .agg(F.sum("visits").alias("total_visits"))
        .withColumn("letters", normalized)
    )
    canonical = name_counts.groupBy("letters").agg(
        F.min_by(
            "medical_specialty", F.struct(-F.col("total_visits"), "medical_specialty")
        ).alias("usual_name"),
        F.max("total_visits").alias("usual_visits"),
    )
    variants = lookup_join(name_counts, canonical, "letters").filter(
        F.col("medical_specialty") != F.col("usual_name")
    )
    return variants.drop("letters")
