"""Cleaning, enrichment and KPI queries computed directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.operators import admissions, case_mix, cohorts, departments
from wardsight.operators.cleaning import clean, aggregate_visit_counts
from wardsight.operators.enrichment import enrich
from wardsight.plans import sql_parts as sql
from wardsight.schemas import ID_COLUMNS, KPI_COLUMNS
from wardsight.sources.tables import read_input, read_layers


def clean_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each encounter's department and parse its length of stay and admission code as numbers."""
    return clean(read_input(spark, data_dir, "encounters")).select(
        *ID_COLUMNS, *KPI_COLUMNS
    )


CLEAN_ENCOUNTERS_SQL = f"""
SELECT encounter_id, patient_nbr, department AS medical_specialty, stay AS time_in_hospital,
       {sql.parse_code("admission_type_id")} AS admission_type_id, readmitted
FROM {sql.visits()}
"""


def enrich_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each encounter with the age and insulin status from its latest raw record."""
    encounters, raw = read_layers(spark, data_dir)
    return enrich(encounters.select("encounter_id", "readmitted"), raw)


ENRICH_ENCOUNTERS_SQL = (
    f"SELECT encounter_id, readmitted, age, insulin, matched FROM {sql.ENRICHED}"
)


def avg_length_of_stay_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean length of stay and visit count per department, sorted by visits descending."""
    visit_counts = aggregate_visit_counts(read_input(spark, data_dir, "encounters"))
    return departments.stay_by_department(visit_counts).orderBy(
        F.desc("total_visits"), "medical_specialty"
    )


AVG_LENGTH_OF_STAY_BY_DEPARTMENT_SQL = f"""
SELECT department AS medical_specialty, {sql.round_half_up("avg(stay)", 2)} AS avg_length_of_stay_days,
       count(*) AS total_visits
FROM {sql.visits()} GROUP BY department
"""


def volume_by_admission_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per admission label, sorted by visits descending."""
    volumes = admissions.count_visits_by_label(
        read_input(spark, data_dir, "encounters")
    )
    return volumes.orderBy(F.desc("total_visits"), "admission_type")


VOLUME_BY_ADMISSION_LABEL_SQL = f"""
SELECT {sql.admission_label("admission_type_id")} AS admission_type, count(*) AS total_visits
FROM encounters GROUP BY 1
"""


def patient_volume_by_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per admission label with rare labels grouped into ``Other``, sorted by visits descending."""
    volumes = admissions.count_visits_by_label(
        read_input(spark, data_dir, "encounters")
    )
    return admissions.build_bucketed_volume(volumes).orderBy(
        F.desc("total_visits"), "admission_type_bucketed"
    )


PATIENT_VOLUME_BY_ADMISSION_TYPE_SQL = f"""
SELECT CASE WHEN total_visits < 500 THEN 'Other' ELSE admission_type END AS admission_type_bucketed,
       CAST(sum(total_visits) AS BIGINT) AS total_visits
FROM ({VOLUME_BY_ADMISSION_LABEL_SQL}) GROUP BY 1
"""


def readmission_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stay, readmission and efficiency metrics per known department with enough visits, busiest first."""
    visit_counts = aggregate_visit_counts(read_input(spark, data_dir, "encounters"))
    return departments.department_scorecard(visit_counts).orderBy(
        F.desc("total_visits"), "medical_specialty"
    )


READMISSION_BY_DEPARTMENT_SQL = sql.scorecard()


def readmission_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission counts and rates by age band and insulin status, excluding small cohorts."""
    return cohorts.build_risk_profile(
        cohorts.aggregate_cohort_counts(*read_layers(spark, data_dir))
    ).orderBy("age", "insulin")


READMISSION_RISK_PROFILE_SQL = f"""
SELECT age, insulin, count(*) AS total_patients,
       {sql.EARLY_READMITS} AS readmit_30_day_count, {sql.ALL_READMITS} AS any_readmit_count,
       {sql.rate(sql.EARLY_READMITS, "count(*)")} AS readmit_30_day_rate_pct,
       {sql.rate(sql.ALL_READMITS, "count(*)")} AS any_readmit_rate_pct
FROM {sql.ENRICHED} GROUP BY age, insulin HAVING count(*) >= 30
"""


def _readmission_by_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS total_patients, {sql.EARLY_READMITS} AS readmit_30_day_count,
       {sql.rate(sql.EARLY_READMITS, "count(*)")} AS readmit_30_day_rate_pct
FROM {sql.ENRICHED} GROUP BY {key}
"""


def readmission_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate per age band."""
    return cohorts.compute_readmission_rate_by(
        cohorts.aggregate_cohort_counts(*read_layers(spark, data_dir)), "age"
    ).orderBy("age")


READMISSION_BY_AGE_SQL = _readmission_by_sql("age")


def readmission_by_insulin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate per insulin status."""
    return cohorts.compute_readmission_rate_by(
        cohorts.aggregate_cohort_counts(*read_layers(spark, data_dir)), "insulin"
    ).orderBy("insulin")


READMISSION_BY_INSULIN_SQL = _readmission_by_sql("insulin")


def readmission_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of visits, 30-day readmission rate and mean stay by department, admission type, age and insulin."""
    return case_mix.build_drilldown_cube(
        case_mix.count_visits_by_case_mix(*read_layers(spark, data_dir))
    )


READMISSION_DRILLDOWN_TOTALS_SQL = f"""
SELECT concat(1 - grouping(department), 1 - grouping(admission_type), 1 - grouping(age), 1 - grouping(insulin))
           AS grain,
       department AS medical_specialty, admission_type, age, insulin,
       count(*) AS total_visits, {sql.EARLY_READMITS} AS readmit_30_day_count,
       {sql.EARLY_READMITS} / count(*) * 100 AS readmit_30_day_rate_pct, avg(stay) AS avg_los_days
FROM (SELECT *, {sql.admission_label("admission_type_id")} AS admission_type FROM {sql.ENRICHED})
GROUP BY CUBE (department, admission_type, age, insulin) HAVING count(*) > 0
"""


def volume_by_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and 30-day readmissions per label for each stored version of the code mappings."""
    encounters = read_input(spark, data_dir, "encounters")
    code_labels = read_input(spark, data_dir, "code_labels")
    return admissions.count_visits_by_mapping(encounters, code_labels)


VOLUME_BY_CODE_MAPPING_SQL = f"""
WITH coded AS (
    SELECT code_column, {sql.parse_code("code_text")} AS code_value, readmitted
    FROM encounters UNPIVOT INCLUDE NULLS (
        code_text FOR code_column IN (admission_type_id, discharge_disposition_id, admission_source_id))
), labelled AS (
    SELECT code_column, mapping_version, code_label, count(*) AS visits, {sql.EARLY_READMITS} AS readmits
    FROM coded
    JOIN (SELECT DISTINCT code_column, mapping_version FROM code_labels) USING (code_column)
    LEFT JOIN code_labels USING (code_column, mapping_version, code_value)
    GROUP BY ALL
)
SELECT code_column, mapping_version, CASE WHEN visits < 500 THEN 'Other' ELSE code_label END AS code_label,
       CAST(sum(visits) AS BIGINT) AS total_visits, CAST(sum(readmits) AS BIGINT) AS readmit_30_day_count
FROM labelled GROUP BY 1, 2, 3
"""
