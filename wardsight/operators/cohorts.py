"""Readmission by age band and insulin status.

``total_patients`` is the published column name for cohort size. It counts visits, not distinct patients.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from wardsight.functions.measures import rate_pct, total
from wardsight.operators.enrichment import join_layers
from wardsight.schemas import struct_of
from wardsight.settings import CHANGED_INSULIN, DEFAULTS, NO_INSULIN

COHORT_KEYS = ("age", "insulin")
_COUNT_COLUMNS = ("visits", "readmit_30_day_count", "any_readmit_count")
COHORT_COUNT_SCHEMA = struct_of(
    **dict.fromkeys(COHORT_KEYS, StringType()),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
)


def sum_by_cohort(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum visits and readmissions per age and insulin, along with any extra aggregates."""
    return counts.groupBy(*COHORT_KEYS).agg(
        *(total(name).alias(name) for name in _COUNT_COLUMNS), *extra_aggs
    )


def aggregate_cohort_counts(encounters: DataFrame, raw: DataFrame) -> DataFrame:
    """Count visits and readmissions per cohort, with no minimum size. This is the input to the functions below."""
    return sum_by_cohort(join_layers(encounters, raw))


def build_risk_profile(
    counts: DataFrame, min_visits: int = DEFAULTS.min_cohort_visits
) -> DataFrame:
    """Return readmission counts and rates for cohorts with enough visits for a reliable rate."""
    return counts.filter(F.col("visits") >= min_visits).select(
        *COHORT_KEYS,
        F.col("visits").alias("total_patients"),
        "readmit_30_day_count",
        "any_readmit_count",
        rate_pct("readmit_30_day_count", "visits").alias("readmit_30_day_rate_pct"),
        rate_pct("any_readmit_count", "visits").alias("any_readmit_rate_pct"),
    )


def compute_readmission_rate_by(counts: DataFrame, key: str) -> DataFrame:
    """Compute the 30-day readmission rate per ``age`` or ``insulin`` over all visits, including small cohorts."""
    return (
        counts.groupBy(key)
        .agg(
            total("visits").alias("total_patients"),
            total("readmit_30_day_count").alias("readmit_30_day_count"),
        )
        .withColumn(
            "readmit_30_day_rate_pct",
            rate_pct("readmit_30_day_count", "total_patients"),
        )
    )


def compute_dose_change_risk(
    counts: DataFrame,
    min_visits: int = DEFAULTS.min_cohort_visits,
    changed_statuses: Sequence[str] = CHANGED_INSULIN,
) -> DataFrame:
    """Compute the relative risk of 30-day readmission for an insulin dose change versus no insulin, per age band."""
    is_changed = F.col("insulin").isin(*changed_statuses)
    is_untreated = F.col("insulin") == NO_INSULIN
    changed_risk = F.try_divide("changed_readmits", "changed_visits")
    untreated_risk = F.try_divide("untreated_readmits", "untreated_visits")
    return (
        counts.groupBy("age")
        .agg(
            total("visits", is_changed).alias("changed_visits"),
            total("readmit_30_day_count", is_changed).alias("changed_readmits"),
            total("visits", is_untreated).alias("untreated_visits"),
            total("readmit_30_day_count", is_untreated).alias("untreated_readmits"),
        )
        .filter(F.least("changed_visits", "untreated_visits") >= min_visits)
        .withColumn("risk_ratio", F.try_divide(changed_risk, untreated_risk))
    )
