"""Streaming jobs run by replaying the stored tables in several batches, with a restart after each."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardsight.plans import sql_parts as sql
from wardsight.plans.kpis import READMISSION_RISK_PROFILE_SQL
from wardsight.schemas import CLEANED_COLUMNS, KPI_COLUMNS
from wardsight.sources.tables import read_input, read_layers
from wardsight.sources.workspace import work_folder
from wardsight.streaming.alerts import watch_uploads
from wardsight.streaming.cleaned_layer import NoticeLoader, append_new_records
from wardsight.streaming.corrections import apply_corrections
from wardsight.streaming.curated import (
    refresh_departments,
    refresh_risk_profile,
    refresh_weekly_volume,
)
from wardsight.streaming.replay import replay


def _replay_raw[Result](
    spark: SparkSession, data_dir: str, job: Callable[..., Result]
) -> Result:
    """Replay the full raw table through ``job`` in arrival order."""
    raw = read_input(spark, data_dir, "raw_encounters")
    folder = work_folder(spark, job.__name__)
    return replay(raw, "landed_at", folder, partial(job, output_folder=folder))


def stream_reprocess_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the department table as raw files arrive and return its final state."""
    return _replay_raw(spark, data_dir, refresh_departments).read()


STREAM_REPROCESS_ON_ARRIVAL_SQL = sql.scorecard("raw_encounters")


def stream_enriched_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the risk profile as cleaned records arrive and return its final state."""
    (encounters, raw), folder = read_layers(spark, data_dir), work_folder(
        spark, "risk-stream"
    )
    job = partial(refresh_risk_profile, raw=raw, output_folder=folder)
    return replay(encounters, "encounter_id", folder, job).read()


STREAM_ENRICHED_RISK_PROFILE_SQL = READMISSION_RISK_PROFILE_SQL


def stream_weekly_admission_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly visits per admission type, assigning late-arriving records to their discharge week."""
    weekly_volume, _ = _replay_raw(spark, data_dir, refresh_weekly_volume)
    return weekly_volume.read()


STREAM_WEEKLY_ADMISSION_VOLUME_SQL = f"""
SELECT CAST(date_trunc('week', discharged_at) AS DATE) AS week_start,
       {sql.admission_label("admission_type_id")} AS admission_type, count(*) AS total_visits,
       count(*) FILTER (landed_at > discharged_at + INTERVAL 336 HOUR) AS late_visits,
       {sql.EARLY_READMITS} AS readmit_30_day_count
FROM raw_encounters WHERE discharged_at IS NOT NULL GROUP BY 1, 2
"""


def stream_cleaned_layer_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer by appending incoming records, deduplicated across batches."""
    return _replay_raw(spark, data_dir, append_new_records).read()


STREAM_CLEANED_LAYER_ONCE_SQL = (
    f"SELECT DISTINCT {', '.join(CLEANED_COLUMNS)} FROM raw_encounters"
)


def stream_load_on_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each upload on its first notice, and return notice and load statistics per upload."""
    notices = read_input(spark, data_dir, "upload_notices")
    folder = work_folder(spark, "notice-stream")
    loader = NoticeLoader(spark, folder)
    replay(
        notices,
        "notified_at",
        folder,
        partial(loader.run, raw=read_input(spark, data_dir, "raw_encounters")),
    )
    return loader.report()


STREAM_LOAD_ON_NOTICE_SQL = """
SELECT upload_id, notice_count, first_notified_at, count(encounter_id) AS loaded_rows,
       count(DISTINCT encounter_id) AS loaded_encounters
FROM (SELECT upload_id, count(*) AS notice_count, min(notified_at) AS first_notified_at FROM upload_notices GROUP BY 1)
LEFT JOIN raw_encounters USING (upload_id) GROUP BY ALL
"""


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply streamed corrections and return the latest state of each corrected encounter."""
    corrections = read_input(spark, data_dir, "encounter_corrections")
    folder = work_folder(spark, "correction-stream")
    state = replay(
        corrections,
        "landed_at",
        folder,
        partial(apply_corrections, output_folder=folder),
    ).read()
    return state.select(
        "encounter_id",
        "correction_id",
        "changed_at",
        "withdrawn",
        *KPI_COLUMNS,
        "correction_count",
    )


STREAM_APPLY_CORRECTIONS_SQL = f"""
SELECT encounter_id, correction_id, changed_at, withdrawn, {", ".join(KPI_COLUMNS)},
       count(DISTINCT correction_id) OVER (PARTITION BY encounter_id) AS correction_count
FROM encounter_corrections
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC, correction_id DESC) = 1
"""


def stream_upload_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts for uploads in which nearly all values of a KPI column are missing."""
    return _replay_raw(spark, data_dir, watch_uploads).read()


STREAM_UPLOAD_QUALITY_ALERTS_SQL = f"""
SELECT upload_id, column_name, count(*) AS total_rows,
       count(*) FILTER (field IS NULL OR field = '?' OR trim(field, ' ') = '') AS missing_rows
FROM raw_encounters UNPIVOT INCLUDE NULLS (field FOR column_name IN ({", ".join(KPI_COLUMNS)}))
GROUP BY upload_id, column_name HAVING total_rows >= 10 AND missing_rows * 10 >= total_rows * 9
"""
