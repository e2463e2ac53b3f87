"""Standard reports built on the curated tables.

Rankings break ties by name so that results are deterministic. Scores are never rescaled: they remain relative to
all scored departments, even when a report shows only a subset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.functions import measures
from wardsight.operators.ordering import rank_top_n, with_global_row_number
from wardsight.settings import (
    CHANGED_INSULIN,
    COMPARED_DEPARTMENTS,
    DEFAULTS,
    KpiSettings,
)

_RATE_COLUMN = "readmit_30_day_rate_pct"
_SUMMARY_COLUMNS = (
    "medical_specialty",
    "total_visits",
    "avg_los_days",
    _RATE_COLUMN,
    "efficiency_score",
)


def _filter_large_departments(scorecard: DataFrame, settings: KpiSettings) -> DataFrame:
    return scorecard.filter(F.col("total_visits") >= settings.min_report_visits)


def _efficiency_band(settings: KpiSettings) -> Column:
    band = measures.efficiency_band(
        F.col("efficiency_score"), settings.high_cut, settings.medium_cut
    )
    return band.alias("efficiency_band")


def _excess_readmissions(benchmark: Column | float) -> Column:
    return measures.excess_readmissions(
        F.col(_RATE_COLUMN), benchmark, F.col("total_visits")
    ).alias("excess_readmissions")


def _above(departments: DataFrame, benchmark: Column | float) -> DataFrame:
    return departments.filter(F.col(_RATE_COLUMN) > benchmark).select(
        "*", _excess_readmissions(benchmark)
    )


def _order_by_score_desc() -> tuple[Column, ...]:
    return F.desc_nulls_last("efficiency_score"), F.asc("medical_specialty")


def build_department_report(
    scorecard: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Return each large department with its efficiency band and excess readmissions, highest score first."""
    report = _filter_large_departments(scorecard, settings).select(
        *_SUMMARY_COLUMNS,
        _efficiency_band(settings),
        _excess_readmissions(settings.benchmark_rate_pct)
    )
    return report.orderBy(*_order_by_score_desc())


def rank_by_excess_readmissions(
    scorecard: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Rank large departments above the benchmark rate by excess readmissions, highest first."""
    above_benchmark = _above(
        _filter_large_departments(scorecard, settings), settings.benchmark_rate_pct
    ).select(
        "medical_specialty",
        "total_visits",
        _RATE_COLUMN,
        "readmit_30_day_count",
        "excess_readmissions",
    )
    return with_global_row_number(
        above_benchmark, F.desc("excess_readmissions"), F.asc("medical_specialty")
    )


def sum_excess_readmissions(
    scorecard: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Summarise :func:`rank_by_excess_readmissions` in one row. The sum is null if no department qualifies."""
    return _above(
        _filter_large_departments(scorecard, settings), settings.benchmark_rate_pct
    ).agg(
        F.sum("excess_readmissions").alias("total_excess_readmissions"),
        F.count("*").alias("departments_above_benchmark"),
    )


def _get_benchmark_value(
    scorecard: DataFrame, measure: str, settings: KpiSettings
) -> Column:
    return (
        scorecard.filter(F.col("medical_specialty") == settings.benchmark_department)
        .select(measure)
        .scalar()
    )


def _with_excess_share(departments: DataFrame, excess_column: str) -> DataFrame:
    return departments.withColumn(
        "excess_share",
        F.try_divide(excess_column, departments.agg(F.sum(excess_column)).scalar()),
    )


def compute_excess_over_benchmark_department(
    scorecard: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Compute excess readmissions against the benchmark department's current rate; empty if it isn't scored."""
    benchmark = _get_benchmark_value(scorecard, _RATE_COLUMN, settings).alias(
        "benchmark_rate_pct"
    )
    large_departments = _filter_large_departments(scorecard, settings).select(
        "medical_specialty", "total_visits", _RATE_COLUMN, benchmark
    )
    return _with_excess_share(
        _above(large_departments, F.col("benchmark_rate_pct")), "excess_readmissions"
    )


def compute_excess_bed_days(
    scorecard: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Compute excess bed days for large departments against the benchmark department's mean length of stay.

    The result is empty if the benchmark department isn't scored.
    """
    benchmark = _get_benchmark_value(scorecard, "avg_los_days", settings).alias(
        "benchmark_los_days"
    )
    excess_los_days = F.col("avg_los_days") - F.col("benchmark_los_days")
    above_benchmark = (
        _filter_large_departments(scorecard, settings)
        .select("medical_specialty", "total_visits", "avg_los_days", benchmark)
        .filter(excess_los_days > 0)
        .withColumn("excess_bed_days", F.round(excess_los_days * F.col("total_visits")))
    )
    return _with_excess_share(above_benchmark, "excess_bed_days")


def rank_by_efficiency(
    scorecard: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Rank large departments by efficiency score, highest first, and add their efficiency band."""
    return with_global_row_number(
        _filter_large_departments(scorecard, settings).select(
            *_SUMMARY_COLUMNS, _efficiency_band(settings)
        ),
        *_order_by_score_desc()
    )


def compare_departments(
    scorecard: DataFrame, departments: Sequence[str] = COMPARED_DEPARTMENTS
) -> DataFrame:
    """Rank the given departments by score, highest first, omitting any that aren't in the scorecard."""
    selected = scorecard.filter(F.col("medical_specialty").isin(*departments)).select(
        *_SUMMARY_COLUMNS
    )
    return rank_top_n(selected, len(departments), *_order_by_score_desc())


def find_least_efficient(
    scorecard: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Return the large department with the lowest non-null efficiency score, if any."""
    scored = _filter_large_departments(scorecard, settings).filter(
        F.col("efficiency_score").isNotNull()
    )
    return (
        scored.select(*_SUMMARY_COLUMNS)
        .orderBy("efficiency_score", "medical_specialty")
        .limit(1)
    )


def roll_up_by_band(
    scorecard: DataFrame, settings: KpiSettings = DEFAULTS
) -> DataFrame:
    """Aggregate by efficiency band with an ``All`` total. Means are visit-weighted and rates derive from counts."""
    return (
        scorecard.select("*", _efficiency_band(settings))
        .rollup("efficiency_band")
        .agg(
            F.count("*").alias("departments"),
            F.sum("total_visits").alias("total_visits"),
            F.sum("readmit_30_day_count").alias("readmit_30_day_count"),
            measures.weighted_mean("avg_los_days", "total_visits").alias(
                "avg_los_days"
            ),
        )
        .withColumn(
            _RATE_COLUMN, measures.percentage("readmit_30_day_count", "total_visits")
        )
        .fillna({"efficiency_band": "All"})
    )


def rank_age_bands(age_summary: DataFrame) -> DataFrame:
    """Rank all age bands by 30-day readmission rate, highest first."""
    return with_global_row_number(
        age_summary, F.desc(_RATE_COLUMN), F.asc_nulls_last("age")
    )


def get_highest_risk_cohorts(
    risk_profile: DataFrame,
    count: int = 10,
    min_visits: int = 100,
    insulin_statuses: Sequence[str] = CHANGED_INSULIN,
) -> DataFrame:
    """Return the top ``count`` cohorts by 30-day readmission rate.

    Eligible cohorts have at least ``min_visits`` visits and one of ``insulin_statuses`` (a changed dose by default).
    """
    sort_order = (F.desc(_RATE_COLUMN), F.asc_nulls_last("age"), F.asc("insulin"))
    eligible = risk_profile.filter(
        F.col("insulin").isin(*insulin_statuses)
        & (F.col("total_patients") >= min_visits)
    )
    return rank_top_n(
        eligible.select("age", "insulin", "total_patients", _RATE_COLUMN),
        count,
        *sort_order
    )
