"""End-to-end lake pipelines that return the results served to downstream consumers."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsight import commands
from wardsight.jobs.dashboard import run_dashboard_job
from wardsight.jobs.publishing import publish_feeds
from wardsight.lake import Lake
from wardsight.operators.joins import union_by_name
from wardsight.plans import sql_parts as sql
from wardsight.plans.changes import MERGE_ENCOUNTER_CORRECTIONS_SQL
from wardsight.plans.layers import PUBLISH_DASHBOARD_FEEDS_SQL
from wardsight.plans.reports import EXCESS_READMISSIONS_BY_DEPARTMENT_SQL
from wardsight.plans.sandbox import create_lake, write_raw_as_csv, register_encounters
from wardsight.plans.uploads import INGEST_RAW_CSV_SQL
from wardsight.schemas import DEPARTMENT_TABLE
from wardsight.sources.landed import export_uploads
from wardsight.sources.raw_layer import RawFormat, RawLayer
from wardsight.sources.tables import read_input
from wardsight.sources.workspace import materialize
from wardsight.streaming.curated import refresh_departments
from wardsight.streaming.replay import replay

_SERVED = "medical_specialty, total_visits, avg_los_days, readmit_30_day_rate_pct, efficiency_score"


def landed_files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads into a lake seeded with raw CSV exports, refresh it and return the feed data points."""
    lake = create_lake(spark, write_raw_as_csv(spark, data_dir))
    export_uploads(read_input(spark, data_dir, "upload_lines"), lake.folder("landing"))
    after_last_landing = F.max("landed_at") + F.expr("INTERVAL 1 MICROSECOND")
    not_before = (
        read_input(spark, data_dir, "raw_encounters").agg(after_last_landing).scalar()
    )
    return run_dashboard_job(
        lake, lake.folder("landing"), line_end="\n", not_before=not_before
    )


LANDED_FILES_TO_DASHBOARD_SQL = f"""
WITH whole_layer AS MATERIALIZED (
    FROM raw_encounters UNION ALL BY NAME
    SELECT *, TIMESTAMP 'infinity' AS landed_at FROM ({INGEST_RAW_CSV_SQL}) WHERE status = 'loaded'
)
FROM (
    WITH raw_encounters AS (FROM whole_layer), encounters AS (SELECT * EXCLUDE (age, insulin) FROM whole_layer)
    FROM ({PUBLISH_DASHBOARD_FEEDS_SQL})
    UNION ALL SELECT 'excess_readmissions', medical_specialty, excess_readmissions, NULL, NULL
    FROM ({EXCESS_READMISSIONS_BY_DEPARTMENT_SQL})
)
"""


def _read_served_results(lake: Lake, change: str) -> DataFrame:
    """Snapshot per-department results from SQL, the excess report and a newly published feed."""
    served_df = commands.sql(lake, f"SELECT {_SERVED} FROM {DEPARTMENT_TABLE}")
    excess_df = commands.report(lake, "excess").select(
        "medical_specialty", "excess_readmissions"
    )
    points = publish_feeds(lake.spark, lake.layers.curated_folder, lake.folder("feeds"))
    bubble_df = points.filter(F.col("feed") == "stay_vs_readmission").withColumnRenamed(
        "category", "medical_specialty"
    )
    for right_df in (excess_df, bubble_df.select("medical_specialty", "bubble_size")):
        served_df = served_df.join(right_df.hint("merge"), "medical_specialty", "left")
    return materialize(served_df.select(F.lit(change).alias("after_change"), "*"))


def serve_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the department table by name after each step: publish, correct, roll back and streaming refresh."""
    lake = create_lake(
        spark, RawLayer(f"{data_dir}/raw_encounters.parquet", RawFormat.PARQUET)
    )
    lake = replace(
        lake, own_cleaned_table=register_encounters(spark, data_dir, lake.layers)
    )
    stream_folder = lake.folder("streams", "departments")
    stream_job = partial(
        refresh_departments,
        output_folder=stream_folder,
        announce=partial(lake.serve, "stream"),
    )
    changes = {
        "publish": lambda: commands.publish(lake, date.today()),
        "correct": lambda: commands.correct(
            lake, f"{data_dir}/encounter_corrections.parquet"
        ),
        "rollback": lambda: commands.rollback(
            lake, DEPARTMENT_TABLE, "the corrections are withdrawn on request"
        ),
        "stream": lambda: replay(
            lake.raw_rows(), "landed_at", stream_folder, stream_job
        ),
    }
    snapshots = []
    for change, apply_change in changes.items():
        apply_change()
        snapshots.append(_read_served_results(lake, change))
    return union_by_name(snapshots)


SERVE_CURRENT_VERSION_SQL = sql.union_all(
    f"""
    SELECT '{change}' AS after_change, {_SERVED},
           CASE WHEN total_visits >= 500 AND readmit_30_day_rate_pct > 7.9e0 THEN {sql.excess_readmissions()} END
               AS excess_readmissions,
           total_visits AS bubble_size
    FROM ({sql.scorecard(source)})
    """
    for change, source in {
        "publish": "encounters",
        "correct": f"({MERGE_ENCOUNTER_CORRECTIONS_SQL})",
        "rollback": "encounters",
        "stream": "raw_encounters",
    }.items()
)
