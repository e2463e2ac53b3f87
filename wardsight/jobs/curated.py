"""The operations and readmission KPI jobs, which together write the five curated tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight.functions.measures import total
from wardsight.jobs.run_log import RunLog
from wardsight.operators.admissions import build_bucketed_volume, count_visits_by_label
from wardsight.operators.cleaning import aggregate_visit_counts, cast_to_declared_types
from wardsight.operators.cohorts import (
    COHORT_COUNT_SCHEMA,
    compute_readmission_rate_by,
    build_risk_profile,
    sum_by_cohort,
)
from wardsight.operators.departments import department_scorecard, stay_by_department
from wardsight.operators.enrichment import join_layers
from wardsight.schemas import (
    ADMISSION_TABLE,
    AGE_TABLE,
    CURATED_TABLES,
    DEPARTMENT_TABLE,
    RISK_TABLE,
    STAY_TABLE,
)
from wardsight.session import run_in_parallel
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.current_versions import CurrentVersions
from wardsight.sources.raw_layer import RawLayer
from wardsight.sources.tables import replace_folder, overwrite_tables
from wardsight.sources.workspace import materialize_with_metrics

OPERATIONS_TABLES = (STAY_TABLE, ADMISSION_TABLE)
READMISSION_TABLES = (DEPARTMENT_TABLE, RISK_TABLE, AGE_TABLE)

COHORT_COUNTS_TABLE = "_work/cohort_tally"


def read_curated(
    spark: SparkSession,
    curated_folder: str,
    table_names: Iterable[str] = tuple(CURATED_TABLES),
) -> dict[str, DataFrame]:
    """Read the current version of each requested curated table, keyed by table name."""
    versions = CurrentVersions(spark, curated_folder)
    return {
        name: spark.read.schema(CURATED_TABLES[name]).parquet(versions.folder(name))
        for name in table_names
    }


def read_cohort_counts(spark: SparkSession, curated_folder: str) -> DataFrame:
    """Read the cohort counts stored by the readmission job, including small cohorts."""
    return spark.read.schema(COHORT_COUNT_SCHEMA).parquet(
        CurrentVersions(spark, curated_folder).folder(COHORT_COUNTS_TABLE)
    )


def set_current_versions(
    spark: SparkSession, curated_folder: str, table_names: Iterable[str], operation: str
) -> None:
    """Mark the folders that a job overwrote in place as the current versions of their tables."""
    CurrentVersions(spark, curated_folder).switch(
        {name: f"{curated_folder}/{name}" for name in table_names}, operation
    )


def _write_admission_table(
    encounters: DataFrame, curated_folder: str, settings: KpiSettings
) -> dict:
    volumes, metrics = materialize_with_metrics(
        count_visits_by_label(encounters, settings.admission_labels),
        input_rows=total("total_visits"),
        unlabelled_rows=total("total_visits", F.col("admission_type").isNull()),
    )
    replace_folder(
        build_bucketed_volume(volumes, settings.min_label_visits),
        f"{curated_folder}/{ADMISSION_TABLE}",
    )
    return metrics


def _write_cohort_tables(
    encounters: DataFrame, raw: DataFrame, curated_folder: str, settings: KpiSettings
) -> dict:
    cohort_totals = sum_by_cohort(
        join_layers(encounters, raw, how="full"),
        total("visits", F.col("raw_rows").isNull()).alias("unmatched_rows"),
        F.count_if(F.col("raw_rows") > 1).alias("repeated_raw_ids"),
    )
    counts, metrics = materialize_with_metrics(
        cohort_totals,
        input_rows=total("visits"),
        unmatched_rows=total("unmatched_rows"),
        repeated_raw_ids=total("repeated_raw_ids"),
    )
    cohorts = counts.filter(F.col("visits") > 0).select(COHORT_COUNT_SCHEMA.names)
    tables = {
        RISK_TABLE: build_risk_profile(cohorts, settings.min_cohort_visits),
        AGE_TABLE: compute_readmission_rate_by(cohorts, "age"),
        COHORT_COUNTS_TABLE: cohorts,
    }
    overwrite_tables(tables, curated_folder)
    return metrics


def write_operations_tables(
    encounters: DataFrame, curated_folder: str, settings: KpiSettings = DEFAULTS
) -> dict:
    """Overwrite the tables for length of stay by department and volume by admission type.

    Returns the counts of input rows and of rows without an admission label. A failed lookup raises no error, so a
    spike in unlabelled rows is the only way to detect it.
    """
    stays = stay_by_department(aggregate_visit_counts(encounters))
    metrics, _ = run_in_parallel(
        encounters.sparkSession,
        lambda: _write_admission_table(encounters, curated_folder, settings),
        lambda: replace_folder(stays, f"{curated_folder}/{STAY_TABLE}"),
    )
    return metrics


def write_readmission_tables(
    encounters: DataFrame,
    raw: DataFrame,
    curated_folder: str,
    settings: KpiSettings = DEFAULTS,
) -> dict:
    """Overwrite the tables for readmissions by department, cohort and age.

    Returns the counts of input rows, rows with no matching raw record, and ids duplicated in the raw layer. The raw
    layer is read and joined only once; the department table doesn't depend on it.
    """
    departments = department_scorecard(aggregate_visit_counts(encounters), settings)
    metrics, _ = run_in_parallel(
        encounters.sparkSession,
        lambda: _write_cohort_tables(encounters, raw, curated_folder, settings),
        lambda: replace_folder(departments, f"{curated_folder}/{DEPARTMENT_TABLE}"),
    )
    return metrics


def write_curated_tables(
    encounters: DataFrame,
    raw: DataFrame,
    curated_folder: str,
    settings: KpiSettings = DEFAULTS,
) -> dict:
    """Overwrite all five curated tables and return the combined operations and readmission metrics."""
    operations_metrics, readmission_metrics = run_in_parallel(
        encounters.sparkSession,
        lambda: write_operations_tables(encounters, curated_folder, settings),
        lambda: write_readmission_tables(encounters, raw, curated_folder, settings),
    )
    return operations_metrics | readmission_metrics


def run_operations_job(
    spark: SparkSession,
    job_name: str,
    cleaned_table: str,
    curated_folder: str,
    settings: KpiSettings = DEFAULTS,
) -> dict:
    """Run :func:`write_operations_tables` on a catalog table. Success is logged only after both writes."""
    with RunLog(spark, curated_folder, job_name).stage("operations_kpis") as metrics:
        encounters = cast_to_declared_types(spark.table(cleaned_table))
        metrics |= write_operations_tables(encounters, curated_folder, settings)
        set_current_versions(
            spark, curated_folder, OPERATIONS_TABLES, "operations_kpis"
        )
    return metrics


def run_readmission_job(
    spark: SparkSession,
    job_name: str,
    cleaned_table: str,
    raw: RawLayer,
    curated_folder: str,
    settings: KpiSettings = DEFAULTS,
) -> dict:
    """Run :func:`write_readmission_tables` on a catalog table. Success is logged only after all writes."""
    with RunLog(spark, curated_folder, job_name).stage("readmission_kpis") as metrics:
        encounters = cast_to_declared_types(spark.table(cleaned_table))
        metrics |= write_readmission_tables(
            encounters, raw.read(spark), curated_folder, settings
        )
        set_current_versions(
            spark,
            curated_folder,
            (*READMISSION_TABLES, COHORT_COUNTS_TABLE),
            "readmission_kpis",
        )
    return metrics
