"""User-facing outputs: dashboard feeds, a report per parameter set, and the follow-up worklist."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.jobs.curated import read_cohort_counts, read_curated
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.operators.cohorts import (
    aggregate_cohort_counts,
    compute_readmission_rate_by,
    build_risk_profile,
)
from wardsight.operators.departments import build_scorecards_by_setting
from wardsight.operators.joins import union_by_name
from wardsight.operators.patients import find_patients_in_cohorts
from wardsight.operators.reports import get_highest_risk_cohorts
from wardsight.schemas import ADMISSION_TABLE, AGE_TABLE, DEPARTMENT_TABLE, STAY_TABLE
from wardsight.sources.tables import replace_folder, overwrite_tables


def to_feed_points(
    df: DataFrame, category: str, measure: str, *extra_cols: Column | str
) -> DataFrame:
    """Project a DataFrame to the feed schema: ``category``, ``measure_value`` and any extra columns."""
    return df.select(
        F.col(category).alias("category"),
        F.col(measure).cast("double").alias("measure_value"),
        *extra_cols,
    )


def publish_feeds(
    spark: SparkSession,
    curated_folder: str,
    feeds_folder: str,
    **extra_feeds: DataFrame,
) -> DataFrame:
    """Overwrite one folder per dashboard visual and extra feed, and return all stored data points.

    Each feed has one row per category, so means and rates stay correct in dashboards that aggregate by summing. The
    rate by insulin is computed from the stored cohort counts, because the risk profile excludes small cohorts.
    """
    stays, admissions, departments, ages = read_curated(
        spark,
        curated_folder,
        (STAY_TABLE, ADMISSION_TABLE, DEPARTMENT_TABLE, AGE_TABLE),
    ).values()
    rate = "readmit_30_day_rate_pct"
    bubble_size = F.col("total_visits").alias("bubble_size")
    rates_by_insulin = compute_readmission_rate_by(
        read_cohort_counts(spark, curated_folder), "insulin"
    )
    feeds = {
        "visits_by_department": to_feed_points(
            stays, "medical_specialty", "total_visits"
        ),
        "stay_by_department": to_feed_points(
            stays, "medical_specialty", "avg_length_of_stay_days"
        ),
        "visits_by_admission_type": to_feed_points(
            admissions, "admission_type_bucketed", "total_visits"
        ),
        "stay_vs_readmission": to_feed_points(
            departments, "medical_specialty", rate, "avg_los_days", bubble_size
        ),
        "rate_by_age": to_feed_points(ages, "age", rate),
        "rate_by_insulin": to_feed_points(rates_by_insulin, "insulin", rate),
    }
    saved_feeds = overwrite_tables(feeds | extra_feeds, feeds_folder)
    return union_by_name(
        points.select(F.lit(name).alias("feed"), "*")
        for name, points in saved_feeds.items()
    )


def publish_setting_reports(
    encounters: DataFrame, settings_table: DataFrame, output_folder: str
) -> DataFrame:
    """Overwrite the department report for every stored parameter set and return the saved reports.

    Each row in ``reports`` includes the name and values of its parameter set. ``settings`` lists every set that was
    run, including those that filter out all departments.
    """
    settings = replace_folder(settings_table, f"{output_folder}/settings")
    return replace_folder(
        build_scorecards_by_setting(aggregate_visit_counts(encounters), settings),
        f"{output_folder}/reports",
    )


def publish_worklist(
    encounters: DataFrame, raw: DataFrame, output_folder: str
) -> DataFrame:
    """Overwrite the follow-up worklist with patients whose latest stay is in one of the highest-risk cohorts."""
    cohorts = get_highest_risk_cohorts(
        build_risk_profile(aggregate_cohort_counts(encounters, raw))
    )
    return replace_folder(
        find_patients_in_cohorts(encounters, raw, cohorts), output_folder
    )
