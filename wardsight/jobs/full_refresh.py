"""Full refresh of the pipeline, from the raw files to the department report."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from wardsight.jobs.checks import run_quality_gate, run_validation
from wardsight.jobs.cleaned_layer import stage_raw_files, write_cleaned_layer
from wardsight.jobs.curated import (
    COHORT_COUNTS_TABLE,
    write_operations_tables,
    write_readmission_tables,
)
from wardsight.jobs.run_log import RunLog
from wardsight.operators.enrichment import DETAIL_COLUMNS
from wardsight.operators.reports import build_department_report
from wardsight.schemas import CLEANED_COLUMNS, CURATED_TABLES, DEPARTMENT_TABLE
from wardsight.session import run_in_parallel
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.catalog import Layers
from wardsight.sources.raw_layer import RawLayer
from wardsight.sources.tables import bounded_tasks


def run_full_refresh(
    spark: SparkSession,
    raw: RawLayer,
    layers: Layers,
    settings: KpiSettings = DEFAULTS,
    rules: DataFrame | None = None,
    before_validation: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild the cleaned and curated layers, publish if all checks pass, and return the department report.

    The raw files are parsed once, so all stages see the same snapshot even if more files arrive during the run. A
    stage starts only if its upstream stages succeeded. Each outcome is logged in ``<curated_folder>/_runs``.

    The new cleaned rows are checked against any quality ``rules`` before they overwrite the existing ones. The
    curated tables and check results are written to ``<curated_folder>/_refreshes/<run id>`` and are not exposed to
    readers until validation passes. ``before_validation`` is an optional hook that is called with this folder.

    Raises:
        CheckFailed: if a blocking rule or the validation fails. The previous curated tables then remain current.
    """
    log = RunLog(spark, layers.curated_folder, "full_refresh")
    folder = f"{layers.curated_folder}/_refreshes/{log.run_id}"

    def run_operations_stage(encounters: DataFrame) -> None:
        with log.stage("operations_kpis") as metrics:
            metrics |= write_operations_tables(encounters, folder, settings)

    def run_readmission_stage(encounters: DataFrame, raw_df: DataFrame) -> None:
        with log.stage("readmission_kpis") as metrics:
            metrics |= write_readmission_tables(encounters, raw_df, folder, settings)

    with ExitStack() as stack:
        with log.stage("raw_files"):
            parsed = stack.enter_context(stage_raw_files(spark, raw, *DETAIL_COLUMNS))
            # Limit task size: later stages sort and group by encounter id, which costs more per row in larger tasks.
            stack.enter_context(bounded_tasks(parsed))
        if rules is not None:
            run_quality_gate(
                rules, parsed.select(*CLEANED_COLUMNS), parsed, folder, settings, log
            )
        with log.stage("cleaned_layer"):
            cleaned = spark.table(
                write_cleaned_layer(
                    parsed, layers.cleaned_folder, layers.cleaned_namespace
                )
            )
        run_in_parallel(
            spark,
            lambda: run_operations_stage(cleaned),
            lambda: run_readmission_stage(cleaned, parsed),
        )
        if before_validation:
            before_validation(folder)
        run_validation(cleaned, parsed, folder, settings, log)
    with log.stage("registration"):
        layers.serve(
            spark,
            {
                name: f"{folder}/{name}"
                for name in (*CURATED_TABLES, COHORT_COUNTS_TABLE)
            },
            "refresh",
        )
    return build_department_report(
        spark.table(layers.curated_table(DEPARTMENT_TABLE)), settings
    )
