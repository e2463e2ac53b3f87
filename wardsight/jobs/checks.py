"""Data quality jobs for the curated layer: a pre-write quality gate and quarantine, and post-write validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.jobs.curated import (
    COHORT_COUNTS_TABLE,
    set_current_versions,
    read_curated,
    write_curated_tables,
)
from wardsight.jobs.run_log import RunLog
from wardsight.operators.quality import check_rules, with_violation_reasons
from wardsight.operators.validation import validate_tables
from wardsight.schemas import CURATED_TABLES
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.tables import collect_configuration_rows, replace_folder

# Maximum number of failed rules listed in an error message. The report contains all of them.
_MAX_REPORTED_RULES = 20


class CheckFailedError(Exception):
    """Raised when a data quality check fails. ``report`` holds the full stored results."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def run_quality_gate(
    rules: DataFrame,
    encounters: DataFrame,
    raw: DataFrame,
    folder: str,
    settings: KpiSettings,
    log: RunLog,
) -> DataFrame:
    """Check the rules as a logged stage. Write the report to ``<folder>/_reports/quality``, then return it or raise."""
    with log.stage("quality_gate") as metrics:
        results = check_rules(rules, encounters, raw, settings.admission_labels)
        report = replace_folder(results, f"{folder}/_reports/quality")
        metrics.update(report.groupBy("status").count().collect())
        if failure_count := metrics.get("fail"):
            failed_rules = (
                report.filter(F.col("status") == "fail")
                .orderBy("rule_name")
                .head(_MAX_REPORTED_RULES)
            )
            names = ", ".join(row.rule_name for row in failed_rules) + (
                " and more" if failure_count > _MAX_REPORTED_RULES else ""
            )
            raise CheckFailedError(f"Curated tables are held back by: {names}.", report)
    return report


def run_gated_refresh(
    rules: DataFrame,
    encounters: DataFrame,
    raw: DataFrame,
    curated_folder: str,
    settings: KpiSettings = DEFAULTS,
) -> DataFrame:
    """Check the quality rules and replace the curated tables only if no blocking rule fails.

    The report is written to ``<curated_folder>/_reports/quality`` and returned or attached to ``CheckFailedError``.
    """
    spark = encounters.sparkSession
    log = RunLog(spark, curated_folder, "gated_refresh")
    report = run_quality_gate(rules, encounters, raw, curated_folder, settings, log)
    with log.stage("curated_tables") as metrics:
        metrics |= write_curated_tables(encounters, raw, curated_folder, settings)
        set_current_versions(
            spark, curated_folder, (*CURATED_TABLES, COHORT_COUNTS_TABLE), "gate"
        )
    return report


def run_validation(
    encounters: DataFrame,
    raw: DataFrame,
    curated_folder: str,
    settings: KpiSettings = DEFAULTS,
    log: RunLog | None = None,
) -> DataFrame:
    """Reconcile the stored curated tables with their input, and log the run as failed on any mismatch.

    The report is written to ``<curated_folder>/_reports/validation`` and returned or attached to ``CheckFailedError``.
    """
    spark = encounters.sparkSession
    with (log or RunLog(spark, curated_folder, "validation")).stage("validation"):
        results = validate_tables(
            read_curated(spark, curated_folder), encounters, raw, settings
        )
        report = replace_folder(results, f"{curated_folder}/_reports/validation")
        if failed_tables := sorted(
            row.table_name
            for row in collect_configuration_rows(report)
            if not row.passed
        ):
            raise CheckFailedError(
                f"Curated tables don't match their input: {', '.join(failed_tables)}.",
                report,
            )
    return report


def quarantine_encounters(
    encounters: DataFrame, output_folder: str, settings: KpiSettings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Write encounters to ``verdict=accepted`` and ``verdict=quarantined`` partitions, and read both back.

    A single write replaces both, so they always come from the same run and together contain exactly its input.
    """
    verdict = F.when(F.col("reasons").isNull(), "accepted").otherwise("quarantined")
    flagged_df = with_violation_reasons(
        encounters, settings.admission_labels
    ).withColumn("verdict", verdict)
    stored_df = replace_folder(flagged_df, output_folder, "verdict")
    return (
        stored_df.filter(F.col("verdict") == "accepted").select(encounters.columns),
        stored_df.filter(F.col("verdict") == "quarantined").select(
            *encounters.columns, "reasons"
        ),
    )
