"""Run the batch jobs that build, validate and publish the layers, and read back their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.jobs import curated
from wardsight.jobs.checks import CheckFailedError, run_validation
from wardsight.jobs.cleaned_layer import run_cleaning_job
from wardsight.jobs.full_refresh import run_full_refresh
from wardsight.jobs.publishing import publish_feeds
from wardsight.operators.validation import union_curated_tables
from wardsight.plans import kpis
from wardsight.plans import sql_parts as sql
from wardsight.plans.sandbox import create_layers, write_raw_as_csv, register_encounters
from wardsight.schemas import (
    ADMISSION_TABLE,
    AGE_TABLE,
    CLEANED_COLUMNS,
    CURATED_TABLES,
    DEPARTMENT_TABLE,
    RISK_TABLE,
    STAY_TABLE,
)
from wardsight.sources.tables import read_layers
from wardsight.sources.workspace import work_folder

WITH_CURATED_TABLES = f"""
WITH {STAY_TABLE} AS ({kpis.AVG_LENGTH_OF_STAY_BY_DEPARTMENT_SQL}),
     {ADMISSION_TABLE} AS ({kpis.PATIENT_VOLUME_BY_ADMISSION_TYPE_SQL}),
     {DEPARTMENT_TABLE} AS ({kpis.READMISSION_BY_DEPARTMENT_SQL}),
     {RISK_TABLE} AS ({kpis.READMISSION_RISK_PROFILE_SQL}),
     {AGE_TABLE} AS ({kpis.READMISSION_BY_AGE_SQL})
"""


def build_cleaned_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer from the raw CSV files and read it back by its registered table name."""
    raw = write_raw_as_csv(spark, data_dir)
    layers = create_layers(spark)
    return spark.table(
        run_cleaning_job(spark, raw, layers.cleaned_folder, layers.cleaned_namespace)
    )


BUILD_CLEANED_LAYER_SQL = f"SELECT {', '.join(CLEANED_COLUMNS)} FROM raw_encounters"


def operations_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the operations job and return the union of its two output tables."""
    layers = create_layers(spark)
    cleaned_table = register_encounters(spark, data_dir, layers)
    curated.run_operations_job(
        spark, "operations", cleaned_table, layers.curated_folder
    )
    combined = union_curated_tables(
        curated.read_curated(spark, layers.curated_folder, curated.OPERATIONS_TABLES)
    )
    label = F.coalesce("medical_specialty", "admission_type_bucketed").alias(
        "group_label"
    )
    return combined.select(
        "table_name", label, "total_visits", "avg_length_of_stay_days"
    )


OPERATIONS_KPI_JOB_SQL = f"""{WITH_CURATED_TABLES}
SELECT '{STAY_TABLE}' AS table_name, medical_specialty AS group_label, total_visits, avg_length_of_stay_days
FROM {STAY_TABLE}
UNION ALL SELECT '{ADMISSION_TABLE}', admission_type_bucketed, total_visits, NULL FROM {ADMISSION_TABLE}
"""

_READMISSION_JOB_COLUMNS = (
    "table_name",
    "medical_specialty",
    "age",
    "insulin",
    *CURATED_TABLES[DEPARTMENT_TABLE].names[1:],
)


def readmission_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the readmission job and return the union of its three output tables."""
    layers = create_layers(spark)
    cleaned_table = register_encounters(spark, data_dir, layers)
    curated.run_readmission_job(
        spark,
        "readmission",
        cleaned_table,
        write_raw_as_csv(spark, data_dir),
        layers.curated_folder,
    )
    output_tables = curated.read_curated(
        spark, layers.curated_folder, curated.READMISSION_TABLES
    )
    return union_curated_tables(output_tables).select(*_READMISSION_JOB_COLUMNS)


READMISSION_KPI_JOB_SQL = f"""{WITH_CURATED_TABLES}
SELECT {", ".join(_READMISSION_JOB_COLUMNS)} FROM (
    SELECT '{DEPARTMENT_TABLE}' AS table_name, * FROM {DEPARTMENT_TABLE}
    UNION ALL BY NAME SELECT '{RISK_TABLE}' AS table_name, total_patients AS total_visits, * FROM {RISK_TABLE}
    UNION ALL BY NAME SELECT '{AGE_TABLE}' AS table_name, total_patients AS total_visits, * FROM {AGE_TABLE}
)
"""


def validate_curated_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated tables and reconcile each stored table against the input."""
    encounters, raw = read_layers(spark, data_dir)
    folder = work_folder(spark, "curated")
    curated.write_curated_tables(encounters, raw, folder)
    try:
        return run_validation(encounters, raw, folder)
    except CheckFailedError as error:
        return error.report


def _validation_sql(
    table: str, size: str, excluded_visits_sql: str = "SELECT 0 AS visits"
) -> str:
    return f"""
    SELECT *, covered_visits + excluded_visits = input_rows AS passed FROM (
        SELECT '{table}' AS table_name, count(*) AS stored_rows,
               CAST(coalesce(sum({size}), 0) AS BIGINT) AS covered_visits,
               (SELECT CAST(coalesce(sum(visits), 0) AS BIGINT) FROM ({excluded_visits_sql})) AS excluded_visits,
               (SELECT count(*) FROM encounters) AS input_rows, CAST(0 AS BIGINT) AS bad_rows
        FROM {table})
    """


VALIDATE_CURATED_OUTPUTS_SQL = WITH_CURATED_TABLES + sql.union_all(
    [
        _validation_sql(STAY_TABLE, "total_visits"),
        _validation_sql(ADMISSION_TABLE, "total_visits"),
        _validation_sql(
            DEPARTMENT_TABLE,
            "total_visits",
            f"SELECT count(*) AS visits FROM {sql.visits()} GROUP BY department "
            "HAVING department = 'Unknown' OR visits < 200",
        ),
        _validation_sql(
            RISK_TABLE,
            "total_patients",
            f"SELECT count(*) AS visits FROM {sql.ENRICHED} GROUP BY age, insulin HAVING visits < 30",
        ),
        _validation_sql(AGE_TABLE, "total_patients"),
    ]
)


def publish_dashboard_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated tables, publish the six dashboard feeds, and return one row per data point."""
    folder = work_folder(spark, "dashboard")
    curated.write_curated_tables(*read_layers(spark, data_dir), f"{folder}/curated")
    return publish_feeds(spark, f"{folder}/curated", f"{folder}/feeds")


PUBLISH_DASHBOARD_FEEDS_SQL = f"""{WITH_CURATED_TABLES}
SELECT 'stay_vs_readmission' AS feed, medical_specialty AS category, readmit_30_day_rate_pct AS measure_value,
       avg_los_days, total_visits AS bubble_size
FROM {DEPARTMENT_TABLE}
UNION ALL SELECT 'visits_by_department', medical_specialty, total_visits, NULL, NULL FROM {STAY_TABLE}
UNION ALL SELECT 'stay_by_department', medical_specialty, avg_length_of_stay_days, NULL, NULL FROM {STAY_TABLE}
UNION ALL SELECT 'visits_by_admission_type', admission_type_bucketed, total_visits, NULL, NULL FROM {ADMISSION_TABLE}
UNION ALL SELECT 'rate_by_age', age, readmit_30_day_rate_pct, NULL, NULL FROM {AGE_TABLE}
UNION ALL SELECT 'rate_by_insulin', insulin, readmit_30_day_rate_pct, NULL, NULL
FROM ({kpis.READMISSION_BY_INSULIN_SQL})
"""


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw CSV files and return the department report."""
    return run_full_refresh(
        spark, write_raw_as_csv(spark, data_dir), create_layers(spark)
    )


FULL_REFRESH_JOB_SQL = f"""
SELECT medical_specialty, total_visits, avg_los_days, readmit_30_day_rate_pct, efficiency_score,
       {sql.band()} AS efficiency_band, {sql.excess_readmissions()} AS excess_readmissions
FROM ({sql.scorecard("raw_encounters")}) WHERE total_visits >= 500
"""
