"""Queries for table versioning, corrections and late-arriving data."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.functions.periods import period_start
from wardsight.jobs import backfill, history
from wardsight.jobs.corrections import CorrectedEncounters, IncrementalDepartments
from wardsight.operators.departments import department_scorecard, stay_by_department
from wardsight.plans import sql_parts as sql
from wardsight.schemas import CURATED_TABLES, DEPARTMENT_TABLE, STAY_TABLE
from wardsight.sources.tables import collect_distinct_periods, read_input
from wardsight.sources.versioned_table import RollbackRefused, VersionedTable
from wardsight.sources.workspace import work_folder

LATE_FROM = date(2025, 1, 1)

_WITH_VERSIONS = f"""
WITH runs AS (
    SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous_as_of
    FROM (
        SELECT DISTINCT CAST(date_trunc('quarter', landed_at) + INTERVAL 3 MONTH AS DATE) AS as_of FROM raw_encounters
    )
), known AS (
    SELECT * FROM raw_encounters JOIN runs ON landed_at < as_of
), versions AS (
    SELECT *, {sql.efficiency_score(window="PARTITION BY as_of")} AS efficiency_score
    FROM {sql.department_metrics("known", keys="as_of,")}
)"""


def _build_versioned_department_table(
    spark: SparkSession, data_dir: str
) -> VersionedTable:
    table = VersionedTable(
        spark, work_folder(spark, DEPARTMENT_TABLE), CURATED_TABLES[DEPARTMENT_TABLE]
    )
    history.publish_quarterly_versions(
        read_input(spark, data_dir, "raw_encounters"), table, department_scorecard
    )
    return table


def versioned_curated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the department table as of each quarter's end, and return all versions."""
    return history.read_version_history(
        _build_versioned_department_table(spark, data_dir)
    )


VERSIONED_CURATED_HISTORY_SQL = f"""{_WITH_VERSIONS}
SELECT *, as_of = (SELECT max(as_of) FROM runs) AS is_current FROM versions
"""


def curated_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's metrics and efficiency band between consecutive quarterly versions."""
    return history.diff_versions(_build_versioned_department_table(spark, data_dir))


CURATED_VERSION_CHANGES_SQL = f"""{_WITH_VERSIONS}
SELECT later.as_of, later.medical_specialty, previous_as_of, earlier.as_of IS NULL AS is_new,
       later.total_visits - earlier.total_visits AS added_visits,
       earlier.readmit_30_day_rate_pct AS rate_before, later.readmit_30_day_rate_pct AS rate_after,
       earlier.efficiency_score AS score_before, later.efficiency_score AS score_after,
       NOT is_new AND {sql.band("score_before")} <> {sql.band("score_after")} AS band_changed
FROM versions later
JOIN runs ON runs.as_of = later.as_of AND previous_as_of IS NOT NULL
LEFT JOIN versions earlier ON earlier.as_of = previous_as_of AND earlier.medical_specialty = later.medical_specialty
"""


def rollback_curated_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quarterly versions of the stay table, roll back the latest if possible, and return the current one."""
    table = VersionedTable(
        spark, work_folder(spark, STAY_TABLE), CURATED_TABLES[STAY_TABLE]
    )
    history.publish_quarterly_versions(
        read_input(spark, data_dir, "raw_encounters"), table, stay_by_department
    )
    with suppress(RollbackRefused):
        table.rollback("withdrawn on request")
    return table.read().withColumns(
        {
            "as_of": F.lit(table.current_version()).cast("date"),
            "versions_kept": F.lit(len(table.versions())),
        }
    )


ROLLBACK_CURATED_VERSION_SQL = f"""{_WITH_VERSIONS}
SELECT department AS medical_specialty, {sql.round_half_up("avg(stay)", 2)} AS avg_length_of_stay_days,
       count(*) AS total_visits, as_of, (SELECT CAST(count(*) AS INTEGER) FROM runs) AS versions_kept
FROM {sql.visits("known")} WHERE as_of = (SELECT coalesce(max(previous_as_of), max(as_of)) FROM runs)
GROUP BY department, as_of
"""


def merge_encounter_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the stored encounters and return the result."""
    table = CorrectedEncounters(spark, work_folder(spark, "corrected"))
    table.load(read_input(spark, data_dir, "encounters"))
    table.merge(read_input(spark, data_dir, "encounter_corrections"))
    return table.read()


MERGE_ENCOUNTER_CORRECTIONS_SQL = """
SELECT encounter_id, medical_specialty, time_in_hospital, admission_type_id, readmitted, correction_id
FROM encounter_corrections
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC, correction_id DESC) = 1 AND NOT withdrawn
UNION ALL
SELECT encounter_id, medical_specialty, time_in_hospital, admission_type_id, readmitted, NULL
FROM encounters ANTI JOIN encounter_corrections USING (encounter_id)
"""


def incremental_department_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the department table with each quarter's corrections and return the result."""
    job = IncrementalDepartments(spark, work_folder(spark, "incremental"))
    job.load(read_input(spark, data_dir, "encounters"))
    corrections = read_input(spark, data_dir, "encounter_corrections")
    quarter = period_start("landed_at", "quarter")
    for quarter_start in collect_distinct_periods(corrections, quarter):
        job.refresh(corrections.filter(quarter == quarter_start))
    return job.departments.read()


INCREMENTAL_DEPARTMENT_REFRESH_SQL = sql.scorecard(
    f"({MERGE_ENCOUNTER_CORRECTIONS_SQL})"
)


def backfill_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly visits per department as of ``LATE_FROM``, then backfill late-arriving records."""
    raw = read_input(spark, data_dir, "raw_encounters")
    folder = work_folder(spark, "monthly-visits")
    backfill.upsert_delivery(
        raw.filter(~backfill.is_late(LATE_FROM)), folder, "on_time", LATE_FROM
    )
    backfill.upsert_delivery(
        raw.filter(backfill.is_late(LATE_FROM)), folder, "late", LATE_FROM
    )
    return backfill.read_monthly_visits(spark, folder)


BACKFILL_LATE_MONTHS_SQL = f"""
SELECT *, bool_or(late_visits > 0) OVER (PARTITION BY discharge_month) AS rewritten FROM (
    SELECT CAST(date_trunc('month', discharged_at) AS DATE) AS discharge_month, department AS medical_specialty,
           count(*) AS total_visits, {sql.EARLY_READMITS} AS readmit_30_day_count,
           count(*) FILTER (landed_at >= DATE '{LATE_FROM}') AS late_visits
    FROM {sql.visits("raw_encounters")} GROUP BY 1, 2
)
"""
