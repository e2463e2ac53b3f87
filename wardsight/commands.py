"""The commands that work on a lake. A docstring is the command's help, and what it returns is shown or stored."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from wardsight.jobs import backfill, checks, curated, history, modelling, publishing
from wardsight.jobs.cleaned_layer import run_cleaning_job
from wardsight.jobs.corrections import IncrementalDepartments
from wardsight.jobs.dashboard import run_dashboard_job
from wardsight.jobs.drift import update_drift_report
from wardsight.jobs.full_refresh import run_full_refresh
from wardsight.jobs.ingest import ingest_uploads
from wardsight.jobs.resumable_refresh import ResumableRefresh, make_curated_builders
from wardsight.jobs.run_log import read_logged_stages
from wardsight.lake import Lake
from wardsight.models import prediction
from wardsight.operators import profiling, reports
from wardsight.operators.cohorts import COHORT_COUNT_SCHEMA
from wardsight.operators.departments import department_scorecard
from wardsight.schemas import (
    AGE_TABLE,
    CORRECTIONS,
    CURATED_TABLES,
    DEPARTMENT_TABLE,
    RISK_TABLE,
)
from wardsight.sources.files import Folder
from wardsight.sources.versioned_table import RollbackRefused, VersionedTable
from wardsight.streaming.alerts import watch_uploads
from wardsight.streaming.cleaned_layer import NoticeLoader, append_new_records
from wardsight.streaming.corrections import apply_corrections
from wardsight.streaming.curated import (
    refresh_departments,
    refresh_risk_profile,
    refresh_weekly_volume,
)
from wardsight.streaming.runner import batch_name, run_available_now

# Per command: its function, and for each parameter after the lake the keywords of ``add_argument``.
COMMANDS: dict[str, tuple[Callable, dict[str, dict]]] = {}

_REPORTS = {
    "departments": lambda lake: reports.build_department_report(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    ),
    "excess": lambda lake: reports.rank_by_excess_readmissions(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    ),
    "total-excess": lambda lake: reports.sum_excess_readmissions(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    ),
    "current-excess": lambda lake: reports.compute_excess_over_benchmark_department(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    ),
    "excess-bed-days": lambda lake: reports.compute_excess_bed_days(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    ),
    "bands": lambda lake: reports.rank_by_efficiency(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    ),
    "band-totals": lambda lake: reports.roll_up_by_band(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    ),
    "least-efficient": lambda lake: reports.find_least_efficient(
        lake.curated(DEPARTMENT_TABLE), lake.settings
    ),
    "head-to-head": lambda lake: reports.compare_departments(
        lake.curated(DEPARTMENT_TABLE)
    ),
    "ages": lambda lake: reports.rank_age_bands(lake.curated(AGE_TABLE)),
    "riskiest-cohorts": lambda lake: reports.get_highest_risk_cohorts(
        lake.curated(RISK_TABLE)
    ),
}

_PROFILES = {
    "missing-values": profiling.column_profile,
    "numeric-ranges": profiling.numeric_ranges,
    "top-values": profiling.top_values,
    "repeated-ids": profiling.repeated_encounters,
    "column-choice": lambda raw: profiling.decide_columns_to_keep(
        profiling.column_profile(raw)
    ),
}

_STREAMS = {
    "departments": lambda lake, folder: refresh_departments(
        lake.raw_stream(), folder, lake.settings, partial(lake.serve, "stream")
    ),
    "weekly-volume": lambda lake, folder: refresh_weekly_volume(
        lake.raw_stream(), folder, lake.settings
    ),
    "cleaned-layer": lambda lake, folder: append_new_records(lake.raw_stream(), folder),
    "alerts": lambda lake, folder: watch_uploads(lake.raw_stream(), folder),
    "corrections": lambda lake, folder: apply_corrections(
        lake.input_stream("encounter_corrections"), folder
    ),
    "notices": lambda lake, folder: NoticeLoader(lake.spark, folder).run(
        lake.input_stream("upload_notices"), lake.raw_stream()
    ),
    "risk-profile": lambda lake, folder: refresh_risk_profile(
        lake.input_stream("encounters"),
        lake.raw_stream(),
        folder,
        lake.settings,
        partial(lake.serve, "stream"),
    ),
}

_MODELS = {
    "risk": lambda lake, folder: modelling.run_risk_job(
        lake.encounters(), lake.raw_rows(), folder
    ),
    "stay": lambda lake, folder: modelling.run_stay_job(
        lake.encounters(), lake.raw_rows(), folder
    ),
    "segments": lambda lake, folder: modelling.run_segmentation_job(
        lake.encounters(), folder
    ),
}

_PREDICTIONS = {"risk": prediction.predict_risk, "stay": prediction.predict_stay}


def _register_command(**arguments: dict) -> Callable:
    def register(function: Callable) -> Callable:
        COMMANDS[function.__name__.replace("_", "-")] = (function, arguments)
        return function

    return register


@_register_command(
    delivery={"help": "name of the folder in landing/ that holds the files"}
)
def ingest(lake: Lake, delivery: str) -> dict:
    """Load a delivery of landed CSV files into the raw layer, and set bad lines aside in rejected/."""
    landed_folder = lake.folder("landing", delivery)
    loaded, rejected = ingest_uploads(
        lake.spark, landed_folder, lake.raw, lake.folder("rejected")
    )
    return {"loaded_lines": loaded.count(), "rejected_lines": rejected.count()}


@_register_command(
    delivery={"help": "name of the folder in landing/ that holds the files"}
)
def deliver(lake: Lake, delivery: str) -> DataFrame:
    """Ingest a delivery, refresh all layers and publish the feeds, and count their points."""
    return (
        run_dashboard_job(lake, lake.folder("landing", delivery))
        .groupBy("feed")
        .count()
    )


@_register_command()
def drift(lake: Lake) -> DataFrame:
    """Add the finished months to the raw layer's history in drift/, and show the columns that shifted most."""
    months = update_drift_report(
        lake.raw_rows(), lake.folder("drift"), until=date.today()
    )
    return months.orderBy("landed_month", "drift", ascending=False)


@_register_command(name={"choices": list(_PROFILES)})
def profile(lake: Lake, name: str) -> DataFrame:
    """Profile the raw layer."""
    return _PROFILES[name](lake.raw_rows())


@_register_command()
def refresh(lake: Lake) -> DataFrame:
    """Rebuild both layers, serve them if any inputs/quality_rules and the validation pass, and show the report."""
    return run_full_refresh(
        lake.spark, lake.raw, lake.layers, lake.settings, lake.quality_rules()
    )


@_register_command()
def clean(lake: Lake) -> str:
    """Build, profile and register the cleaned layer."""
    return run_cleaning_job(
        lake.spark, lake.raw, lake.layers.cleaned_folder, lake.layers.cleaned_namespace
    )


@_register_command(
    job_name={
        "nargs": "?",
        "default": "operations",
        "help": "name of the run in the run log",
    }
)
def operations_kpis(lake: Lake, job_name: str) -> dict:
    """Write the curated tables of stay by department and volume by admission type."""
    folder = lake.layers.curated_folder
    figures = curated.run_operations_job(
        lake.spark, job_name, lake.cleaned_table(), folder, lake.settings
    )
    lake.layers.register_current(lake.spark, curated.OPERATIONS_TABLES)
    return figures


@_register_command(
    job_name={
        "nargs": "?",
        "default": "readmission",
        "help": "name of the run in the run log",
    }
)
def readmission_kpis(lake: Lake, job_name: str) -> dict:
    """Write the curated tables of readmission by department, by cohort and by age."""
    folder = lake.layers.curated_folder
    figures = curated.run_readmission_job(
        lake.spark, job_name, lake.cleaned_table(), lake.raw, folder, lake.settings
    )
    lake.layers.register_current(lake.spark, curated.READMISSION_TABLES)
    return figures


@_register_command()
def register(lake: Lake) -> list[dict]:
    """Register the cleaned and curated folders as tables, and list how their columns changed."""
    return [
        asdict(table)
        for tables in lake.layers.register(lake.spark).values()
        for table in tables
    ]


@_register_command()
def gate(lake: Lake) -> DataFrame:
    """Check the rules in inputs/quality_rules, and write the curated tables only if no blocking one fails."""
    rules = lake.input_rows("quality_rules")
    folder = lake.layers.curated_folder
    results = checks.run_gated_refresh(
        rules, lake.encounters(), lake.raw_rows(), folder, lake.settings
    )
    lake.layers.register_current(lake.spark)
    return results


@_register_command()
def validate(lake: Lake) -> DataFrame:
    """Reconcile the stored curated tables with the cleaned layer."""
    return checks.run_validation(
        lake.encounters(), lake.raw_rows(), lake.layers.curated_folder, lake.settings
    )


@_register_command()
def quarantine(lake: Lake) -> DataFrame:
    """Split the cleaned layer into accepted and faulty rows in screened/, and count the faults."""
    _, faulty = checks.quarantine_encounters(
        lake.encounters(), lake.folder("screened"), lake.settings
    )
    return faulty.groupBy("reasons").count().orderBy("count", ascending=False)


@_register_command(name={"choices": list(_REPORTS)})
def report(lake: Lake, name: str) -> DataFrame:
    """Answer a standing question from the curated tables."""
    return _REPORTS[name](lake)


@_register_command(statement={"help": "a statement in Spark SQL"})
def sql(lake: Lake, statement: str) -> DataFrame:
    """Run SQL on the registered tables. Curated ones need no namespace before their name."""
    if lake.spark.catalog.databaseExists(lake.layers.cleaned_namespace):
        lake.layers.register_current(lake.spark)
    else:
        lake.layers.register(lake.spark)
    before = lake.spark.catalog.currentDatabase()
    lake.spark.catalog.setCurrentDatabase(lake.layers.curated_namespace)
    try:
        return lake.spark.sql(statement)
    finally:
        lake.spark.catalog.setCurrentDatabase(before)


@_register_command()
def feeds(lake: Lake) -> DataFrame:
    """Publish the six dashboard feeds to feeds/, and count their points."""
    points = publishing.publish_feeds(
        lake.spark, lake.layers.curated_folder, lake.folder("feeds")
    )
    return points.groupBy("feed").count()


@_register_command()
def setting_reports(lake: Lake) -> DataFrame:
    """Write the department report under each parameter set of inputs/kpi_settings to setting_reports/."""
    settings = lake.input_rows("kpi_settings")
    return publishing.publish_setting_reports(
        lake.encounters(), settings, lake.folder("setting_reports")
    )


@_register_command()
def worklist(lake: Lake) -> dict:
    """Write the patients to follow up after discharge to worklist/."""
    patients = publishing.publish_worklist(
        lake.encounters(), lake.raw_rows(), lake.folder("worklist")
    )
    return {"patients": patients.count()}


@_register_command(
    version={"type": date.fromisoformat, "help": "date that names the version"}
)
def publish(lake: Lake, version: date) -> DataFrame:
    """Publish and serve a dated version of all curated tables in versioned/. Run it again to resume after a stop."""
    job = ResumableRefresh(lake.spark, lake.folder("versioned"), version.isoformat())
    builders = make_curated_builders(lake.encounters(), lake.raw_rows(), lake.settings)
    job.run(builders)
    cohorts = VersionedTable(
        lake.spark,
        lake.folder("versioned", curated.COHORT_COUNTS_TABLE),
        COHORT_COUNT_SCHEMA,
    )
    if job.refresh_id not in cohorts.versions():
        cohorts.publish(builders[curated.COHORT_COUNTS_TABLE](), job.refresh_id)
    lake.serve("publish", job.tables | {curated.COHORT_COUNTS_TABLE: cohorts})
    return job.summary()


@_register_command()
def publish_quarters(lake: Lake) -> DataFrame:
    """Publish the department table as of each past quarter's end to versioned/, and show what changed."""
    table = lake.versioned(DEPARTMENT_TABLE)
    build = partial(department_scorecard, settings=lake.settings)
    history.publish_quarterly_versions(
        lake.raw_rows(), table, build, until=date.today()
    )
    lake.serve("publish", {DEPARTMENT_TABLE: table})
    return history.diff_versions(table, lake.settings)


@_register_command(
    table={"choices": list(CURATED_TABLES)}, reason={"help": "why, for the audit log"}
)
def rollback(lake: Lake, table: str, reason: str) -> dict:
    """Withdraw the version of a table that readers get, whichever job wrote it, and serve the one before."""
    current = lake.current_versions()
    dated = lake.versioned(table)
    withdrawn = current.folder(table)
    newest = dated.current_version()
    current.withdraw(table, reason)
    lake.layers.register_current(lake.spark, [table])
    if newest and Folder(lake.spark, dated.folder(newest)).uri() == withdrawn:
        with suppress(RollbackRefused):
            dated.rollback(reason)
    return {"withdrawn": withdrawn, "current": current.folder(table)}


@_register_command()
def versions(lake: Lake) -> list[dict]:
    """List every change of the versions that readers get."""
    return lake.current_versions().audit_log()


@_register_command(batch={"help": "Parquet file or folder of corrections"})
def correct(lake: Lake, batch: str) -> dict:
    """Merge a batch of corrections into corrected/, and serve the department table that follows from it."""
    job = IncrementalDepartments(lake.spark, lake.folder("corrected"), lake.settings)
    if not job.is_loaded():
        job.load(lake.encounters())
    counts = job.refresh(lake.spark.read.schema(CORRECTIONS).parquet(batch))
    lake.serve("correct", {DEPARTMENT_TABLE: job.departments})
    return counts


@_register_command(
    late_from={
        "type": date.fromisoformat,
        "help": "first day of the uploads that count as late",
    }
)
def backfill_months(lake: Lake, late_from: date) -> dict:
    """Count the raw files that arrived since the last run, and rewrite the months of monthly_visits/ they touch."""
    folder, months = lake.folder("monthly_visits"), []

    def add(rows: DataFrame, batch_id: int) -> None:
        months.extend(
            backfill.upsert_delivery(rows, folder, batch_name(batch_id), late_from)
        )

    run_available_now(lake.raw_stream(), add, folder)
    return {"rewritten_months": list(dict.fromkeys(months))}


@_register_command(name={"choices": list(_STREAMS)})
def stream(lake: Lake, name: str) -> None:
    """Process the files that arrived since the last run into streams/<name>, and end."""
    _STREAMS[name](lake, lake.folder("streams", name))


@_register_command(name={"choices": list(_MODELS)})
def train(lake: Lake, name: str) -> None:
    """Train a model, and write its results and quality figures to models/<name>."""
    _MODELS[name](lake, lake.folder("models", name))


@_register_command(name={"choices": list(_PREDICTIONS)})
def predict(lake: Lake, name: str) -> DataFrame:
    """Apply the model saved in models/<name> to the cleaned layer as it is now, without training again."""
    saved_model = lake.spark.read.parquet(lake.folder("models", name, "model"))
    return _PREDICTIONS[name](
        saved_model, prediction.build_model_inputs(lake.encounters(), lake.raw_rows())
    )


@_register_command()
def runs(lake: Lake) -> list[dict]:
    """List the logged stages of the runs that wrote the curated layer."""
    return read_logged_stages(lake.spark, lake.layers.curated_folder)
