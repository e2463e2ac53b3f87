"""Data quality checks on the cleaned layer."""

from pyspark.sql import DataFrame, SparkSession

from wardsight.jobs.checks import (
    CheckFailedError,
    quarantine_encounters,
    run_gated_refresh,
)
from wardsight.operators import admissions, departments, reconciliation
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.plans import sql_parts as sql
from wardsight.schemas import CLEANED_COLUMNS, COUNT_COLUMNS, ID_COLUMNS
from wardsight.sources.tables import read_input, read_layers
from wardsight.sources.workspace import work_folder

_ADMISSION_CODE = sql.parse_code("admission_type_id")
_HAS_NO_LABEL = f"coalesce({_ADMISSION_CODE} NOT BETWEEN 1 AND 8, true)"


def join_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, unmatched and potential fan-out rows for the admission lookup and raw enrichment joins."""
    encounters, raw = read_layers(spark, data_dir)
    admission_coverage = reconciliation.compute_admission_coverage(encounters)
    return admission_coverage.unionByName(
        reconciliation.compute_enrichment_coverage(encounters, raw)
    )


JOIN_COVERAGE_CHECK_SQL = sql.union_all(
    f"""
    SELECT '{name}' AS lookup_name, count(*) AS input_rows, count(*) - count(wanted) AS null_key_rows,
           count(partners) AS matched_rows, count(wanted) - count(partners) AS unmatched_rows,
           CAST(coalesce(sum(partners - 1), 0) AS BIGINT) AS surplus_rows,
           matched_rows / nullif(input_rows, 0) AS matched_share
    FROM (SELECT {join_key} AS wanted FROM encounters)
    LEFT JOIN (SELECT offered, count(*) AS partners FROM ({lookup_sql}) GROUP BY offered) ON wanted = offered
    """
    for name, join_key, lookup_sql in [
        ("admission_type", _ADMISSION_CODE, "SELECT unnest(range(1, 9)) AS offered"),
        (
            "raw_enrichment",
            "encounter_id",
            "SELECT encounter_id AS offered FROM raw_encounters",
        ),
    ]
)


def unmatched_admission_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission type values that have no matching label, with the reason for each."""
    return admissions.find_unlabelled_codes(read_input(spark, data_dir, "encounters"))


UNMATCHED_ADMISSION_CODES_SQL = f"""
SELECT admission_type_id AS raw_value, {_ADMISSION_CODE} AS parsed_code,
       CASE WHEN raw_value IS NULL THEN 'missing' WHEN parsed_code IS NULL THEN 'unreadable'
            ELSE 'unmapped' END AS reason,
       count(*) AS total_visits, min(encounter_id) AS first_encounter_id
FROM encounters WHERE {_HAS_NO_LABEL} GROUP BY admission_type_id
"""


def department_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find department names that differ from a more frequent one only in case or whitespace, which splits its KPIs."""
    return departments.find_spelling_variants(
        aggregate_visit_counts(read_input(spark, data_dir, "encounters"))
    )


DEPARTMENT_NAME_VARIANTS_SQL = rf"""
SELECT department AS medical_specialty, total_visits, first(department) OVER alike AS usual_name,
       first(total_visits) OVER alike AS usual_visits
FROM (SELECT department, count(*) AS total_visits FROM {sql.visits()} GROUP BY department)
WINDOW alike AS (PARTITION BY lower(regexp_replace(department, '[\s\pZ]', '', 'g')) ORDER BY -total_visits, department)
QUALIFY department <> usual_name
"""


def reconcile_raw_and_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters that are missing, added or changed in the cleaned layer compared with the raw layer."""
    return reconciliation.find_layer_differences(*read_layers(spark, data_dir))


RECONCILE_RAW_AND_CLEANED_SQL = f"""
WITH raw AS (
    SELECT {", ".join(CLEANED_COLUMNS)} FROM raw_encounters
), findings AS (
    SELECT encounter_id, 'raw row' AS finding FROM raw
    UNION ALL SELECT encounter_id, 'cleaned row' FROM encounters
    UNION ALL SELECT encounter_id, 'only raw' FROM (FROM raw EXCEPT FROM encounters)
    UNION ALL SELECT encounter_id, 'only cleaned' FROM (FROM encounters EXCEPT FROM raw)
)
SELECT encounter_id,
       CASE WHEN NOT bool_or(finding = 'cleaned row') THEN 'raw_only'
            WHEN NOT bool_or(finding = 'raw row') THEN 'cleaned_only' ELSE 'different' END AS status,
       count(*) FILTER (finding = 'raw row') AS raw_rows, count(*) FILTER (finding = 'cleaned row') AS cleaned_rows,
       count(*) FILTER (finding = 'only raw') AS raw_only_records,
       count(*) FILTER (finding = 'only cleaned') AS cleaned_only_records
FROM findings WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING bool_or(finding LIKE 'only %')
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each quality rule, writing the curated tables only if no blocking rule fails."""
    rules = read_input(spark, data_dir, "quality_rules")
    try:
        return run_gated_refresh(
            rules, *read_layers(spark, data_dir), work_folder(spark, "curated")
        )
    except CheckFailedError as error:
        return error.report


QUALITY_GATE_SQL = f"""
WITH texts AS (
    SELECT column_name, value_text
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM encounters)
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN ({", ".join(CLEANED_COLUMNS)}))
), counted AS (
    SELECT rule_name, max_share, blocking, CASE
        WHEN r.column_name NOT IN {CLEANED_COLUMNS} THEN NULL
        WHEN fault_kind = 'nulls' THEN count(t.column_name) - count(value_text)
        WHEN fault_kind = 'placeholders' THEN count(*) FILTER (value_text = '?')
        WHEN fault_kind = 'negatives' THEN count(*) FILTER ({sql.parse_number("value_text")} < 0)
        WHEN fault_kind = 'repeats' THEN count(value_text) - count(DISTINCT value_text)
        WHEN fault_kind = 'unmatched' AND r.column_name = 'admission_type_id'
            THEN (SELECT count(*) FROM encounters WHERE {_HAS_NO_LABEL})
        WHEN fault_kind = 'unmatched' AND r.column_name = 'encounter_id'
            THEN (SELECT count(*) FROM encounters ANTI JOIN raw_encounters USING (encounter_id))
        END AS fault_count
    FROM quality_rules r LEFT JOIN texts t ON r.column_name = t.column_name
    GROUP BY rule_name, r.column_name, fault_kind, max_share, blocking
), judged AS (
    SELECT rule_name, fault_count, fault_share,
           CASE WHEN fault_count IS NULL THEN 'invalid' WHEN fault_share <= max_share THEN 'pass'
                WHEN blocking THEN 'fail' ELSE 'warn' END AS status
    FROM (SELECT *, fault_count / (SELECT greatest(count(*), 1) FROM encounters) AS fault_share FROM counted)
)
SELECT *, bool_and(status <> 'fail') OVER () AS gate_open FROM judged
"""


def quarantine_bad_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned layer into valid and quarantined rows, and return the quarantined rows with their reasons."""
    _, quarantined = quarantine_encounters(
        read_input(spark, data_dir, "encounters"), work_folder(spark, "screened")
    )
    return quarantined.select(
        *ID_COLUMNS, "time_in_hospital", "admission_type_id", "readmitted", "reasons"
    )


QUARANTINE_BAD_ENCOUNTERS_SQL = f"""
SELECT encounter_id, patient_nbr, time_in_hospital, admission_type_id, readmitted, concat_ws(',',
    CASE WHEN encounter_id IS NULL THEN 'no_id' END,
    CASE WHEN count(encounter_id) OVER (PARTITION BY encounter_id) > 1 THEN 'repeated_id' END,
    CASE WHEN stay IS NULL OR stay < 0 THEN 'bad_stay' END,
    CASE WHEN {_HAS_NO_LABEL} THEN 'bad_admission' END,
    CASE WHEN readmitted IS NULL OR readmitted NOT IN ('<30', '>30', 'NO') THEN 'bad_outcome' END,
    CASE WHEN {" OR ".join(f"{name} < 0" for name in COUNT_COLUMNS)} THEN 'negative_count' END) AS reasons
FROM {sql.visits()} QUALIFY reasons <> ''
"""
