"""Standard reports. Each writes and registers the curated table it needs, then queries that table."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.jobs.publishing import publish_setting_reports
from wardsight.operators import cohorts, reports
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.operators.departments import department_scorecard
from wardsight.plans import sql_parts as sql
from wardsight.plans.kpis import (
    READMISSION_BY_AGE_SQL,
    READMISSION_BY_DEPARTMENT_SQL,
    READMISSION_RISK_PROFILE_SQL,
)
from wardsight.plans.sandbox import register_curated_table
from wardsight.schemas import AGE_TABLE, DEPARTMENT_TABLE, KPI_SETTINGS, RISK_TABLE
from wardsight.settings import COMPARED_DEPARTMENTS
from wardsight.sources.tables import read_input, read_layers
from wardsight.sources.workspace import work_folder

_SUMMARY = "medical_specialty, total_visits, avg_los_days, readmit_30_day_rate_pct, efficiency_score"
_PLACE_BY_SCORE = "CAST(row_number() OVER (ORDER BY efficiency_score DESC NULLS LAST, medical_specialty) AS INTEGER)"
_LARGE_DEPARTMENTS = (
    f"(SELECT * FROM ({READMISSION_BY_DEPARTMENT_SQL}) WHERE total_visits >= 500)"
)


def _build_department_table(spark: SparkSession, data_dir: str) -> DataFrame:
    visit_counts = aggregate_visit_counts(read_input(spark, data_dir, "encounters"))
    return register_curated_table(department_scorecard(visit_counts), DEPARTMENT_TABLE)


def excess_readmissions_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank large departments by 30-day readmissions in excess of the benchmark rate."""
    return reports.rank_by_excess_readmissions(_build_department_table(spark, data_dir))


EXCESS_READMISSIONS_BY_DEPARTMENT_SQL = f"""
SELECT medical_specialty, total_visits, readmit_30_day_rate_pct, readmit_30_day_count,
       {sql.excess_readmissions()} AS excess_readmissions,
       CAST(row_number() OVER (ORDER BY {sql.excess_readmissions()} DESC, medical_specialty) AS INTEGER) AS place
FROM {_LARGE_DEPARTMENTS} WHERE readmit_30_day_rate_pct > 7.9e0
"""


def total_excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total excess readmissions and the number of large departments above the benchmark."""
    return reports.sum_excess_readmissions(_build_department_table(spark, data_dir))


TOTAL_EXCESS_READMISSIONS_SQL = f"""
SELECT sum(excess_readmissions) AS total_excess_readmissions, count(*) AS departments_above_benchmark
FROM ({EXCESS_READMISSIONS_BY_DEPARTMENT_SQL})
"""


def excess_over_current_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess readmissions against the benchmark department's current rate instead of a constant."""
    return reports.compute_excess_over_benchmark_department(
        _build_department_table(spark, data_dir)
    )


EXCESS_OVER_CURRENT_BENCHMARK_SQL = f"""
SELECT medical_specialty, total_visits, readmit_30_day_rate_pct, benchmark_rate_pct,
       {sql.excess_readmissions("benchmark_rate_pct")} AS excess_readmissions,
       excess_readmissions / nullif(sum(excess_readmissions) OVER (), 0) AS excess_share
FROM (
    SELECT *, max(readmit_30_day_rate_pct) FILTER (medical_specialty = 'Cardiology') OVER () AS benchmark_rate_pct
    FROM ({READMISSION_BY_DEPARTMENT_SQL})
)
WHERE total_visits >= 500 AND readmit_30_day_rate_pct > benchmark_rate_pct
"""


def excess_bed_days_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess bed days for large departments against the benchmark department's average length of stay."""
    return reports.compute_excess_bed_days(_build_department_table(spark, data_dir))


EXCESS_BED_DAYS_BY_DEPARTMENT_SQL = f"""
SELECT medical_specialty, total_visits, avg_los_days, benchmark_los_days,
       {sql.round_half_up("(avg_los_days - benchmark_los_days) * total_visits", 0)} AS excess_bed_days,
       excess_bed_days / nullif(sum(excess_bed_days) OVER (), 0) AS excess_share
FROM (
    SELECT *, max(avg_los_days) FILTER (medical_specialty = 'Cardiology') OVER () AS benchmark_los_days
    FROM ({READMISSION_BY_DEPARTMENT_SQL})
)
WHERE total_visits >= 500 AND avg_los_days > benchmark_los_days
"""


def department_efficiency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify large departments as high, medium or low efficiency, ranked by descending score."""
    return reports.rank_by_efficiency(_build_department_table(spark, data_dir))


DEPARTMENT_EFFICIENCY_BANDS_SQL = f"""
SELECT {_SUMMARY}, {sql.band()} AS efficiency_band, {_PLACE_BY_SCORE} AS place FROM {_LARGE_DEPARTMENTS}
"""


def department_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six departments in ``COMPARED_DEPARTMENTS`` by descending efficiency score."""
    return reports.compare_departments(_build_department_table(spark, data_dir))


DEPARTMENT_HEAD_TO_HEAD_SQL = f"""
SELECT {_SUMMARY}, {_PLACE_BY_SCORE} AS place
FROM ({READMISSION_BY_DEPARTMENT_SQL}) WHERE medical_specialty IN {COMPARED_DEPARTMENTS}
"""


def least_efficient_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the large department with the lowest efficiency score."""
    return reports.find_least_efficient(_build_department_table(spark, data_dir))


LEAST_EFFICIENT_DEPARTMENT_SQL = f"""
SELECT {_SUMMARY} FROM {_LARGE_DEPARTMENTS} WHERE efficiency_score IS NOT NULL
ORDER BY efficiency_score, medical_specialty LIMIT 1
"""


def efficiency_band_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up department metrics to efficiency bands and a grand total, using volume-weighted averages."""
    return reports.roll_up_by_band(_build_department_table(spark, data_dir))


EFFICIENCY_BAND_ROLLUP_SQL = f"""
SELECT efficiency_band, count(*) AS departments, CAST(sum(total_visits) AS BIGINT) AS total_visits,
       CAST(sum(readmit_30_day_count) AS BIGINT) AS readmit_30_day_count,
       sum(avg_los_days * total_visits) / sum(total_visits) FILTER (avg_los_days IS NOT NULL) AS avg_los_days,
       sum(readmit_30_day_count) / sum(total_visits) * 100 AS readmit_30_day_rate_pct
FROM (SELECT *, unnest([{sql.band()}, 'All']) AS efficiency_band FROM ({READMISSION_BY_DEPARTMENT_SQL}))
GROUP BY efficiency_band
"""


def age_readmission_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age bands by 30-day readmission rate."""
    by_age = cohorts.compute_readmission_rate_by(
        cohorts.aggregate_cohort_counts(*read_layers(spark, data_dir)), "age"
    )
    return reports.rank_age_bands(register_curated_table(by_age, AGE_TABLE))


AGE_READMISSION_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY readmit_30_day_rate_pct DESC, age NULLS LAST) AS INTEGER) AS place
FROM ({READMISSION_BY_AGE_SQL})
"""


def top_insulin_risk_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten combinations of age band and insulin dose change by 30-day readmission rate."""
    profile = cohorts.build_risk_profile(
        cohorts.aggregate_cohort_counts(*read_layers(spark, data_dir))
    )
    return reports.get_highest_risk_cohorts(register_curated_table(profile, RISK_TABLE))


TOP_INSULIN_RISK_COHORTS_SQL = f"""
SELECT age, insulin, total_patients, readmit_30_day_rate_pct,
       CAST(row_number() OVER (ORDER BY readmit_30_day_rate_pct DESC, age NULLS LAST, insulin) AS INTEGER) AS place
FROM ({READMISSION_RISK_PROFILE_SQL}) WHERE insulin IN ('Up', 'Down') AND total_patients >= 100
QUALIFY place <= 10
"""


def department_kpis_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department report for each parameter set in ``kpi_settings``."""
    encounters = read_input(spark, data_dir, "encounters")
    settings = read_input(spark, data_dir, "kpi_settings")
    published_df = publish_setting_reports(
        encounters, settings, work_folder(spark, "setting-reports")
    )
    return published_df.drop(
        *(name for name in KPI_SETTINGS.names if name != "setting_name")
    )


DEPARTMENT_KPIS_BY_SETTING_SQL = f"""
SELECT setting_name, {_SUMMARY}, {sql.band("efficiency_score", "high_cut", "medium_cut")} AS efficiency_band,
       {sql.excess_readmissions("benchmark_rate_pct")} AS excess_readmissions
FROM (
    SELECT *, {sql.efficiency_score("stay_weight", "PARTITION BY setting_name")} AS efficiency_score
    FROM {sql.department_metrics(min_visits=1)} JOIN kpi_settings ON total_visits >= min_department_visits
)
WHERE total_visits >= min_report_visits
"""
