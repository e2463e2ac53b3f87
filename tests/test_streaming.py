"""Test that streaming jobs recover from a crash between writing a micro-batch's output and committing the batch."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_rows,
    correction,
    make_df,
    raw_row,
    corrupt_partitions,
    read_parquet_rows,
    make_visit,
    write_parquet_file,
    write_tables,
)
from wardsight import schemas
from wardsight.plans import streams
from wardsight.settings import KpiSettings
from wardsight.sources.key_blocks import ENCOUNTER_BLOCKS, UPLOAD_BLOCKS
from wardsight.sources.keyed_table import KeyedTable
from wardsight.sources.raw_layer import export_raw_csv
from wardsight.streaming.alerts import watch_uploads
from wardsight.streaming.cleaned_layer import NoticeLoader, append_new_records
from wardsight.streaming.corrections import apply_corrections
from wardsight.streaming.curated import (
    refresh_departments,
    refresh_risk_profile,
    refresh_weekly_volume,
)
from wardsight.streaming.runner import read_parquet_stream, read_raw_stream

LOW_THRESHOLD_SETTINGS = KpiSettings(min_department_visits=3, min_cohort_visits=3)
OLD, BETWEEN, NEW = (block * ENCOUNTER_BLOCKS.width for block in (0, 1, 2))


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to an input file and run a job. By default, delete the previous batch's commit to force a replay."""
    input_dir = tmp_path / "landed"
    output_dir = tmp_path / "output"

    def write_and_run(rows, schema, job, replay=True, **job_kwargs):
        batch_id = len(list(input_dir.glob("*")))
        write_parquet_file(input_dir / f"{batch_id}.parquet", rows, schema)
        for commit_file in (
            output_dir.glob(f"**/commits/*{batch_id - 1}*") if replay else ()
        ):
            commit_file.unlink()
        return job(
            read_parquet_stream(spark, str(input_dir), schema),
            output_folder=str(output_dir),
            **job_kwargs,
        )

    return write_and_run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but fail the job just before it commits the batch to its keyed table."""

    def failing_upsert(*_):
        raise OSError("made-up crash")

    def write_and_crash(rows, schema, job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(KeyedTable, "upsert", failing_upsert)
            deliver(rows, schema, job)

    return write_and_crash


def test_min_department_visits_applies_across_batches(deliver):
    table = deliver(
        [make_visit(stay="1")] * 2,
        schemas.CLEANED,
        refresh_departments,
        settings=LOW_THRESHOLD_SETTINGS,
    )
    assert table.read().collect() == []
    table = deliver(
        [make_visit(stay="4", outcome="<30")],
        schemas.CLEANED,
        refresh_departments,
        settings=LOW_THRESHOLD_SETTINGS,
    )
    assert table.read().collect() == [("Cardiology", 3, 2.0, 1, 1, 33.3, 33.3, None)]
    assert len(table.versions()) == 2


def test_department_without_new_visits_is_rescored(deliver):
    deliver(
        [make_visit("Slow", "9", "<30")] * 3,
        schemas.CLEANED,
        refresh_departments,
        settings=LOW_THRESHOLD_SETTINGS,
    )
    table = deliver(
        [make_visit("Quick", "1")] * 3,
        schemas.CLEANED,
        refresh_departments,
        settings=LOW_THRESHOLD_SETTINGS,
    )
    assert_rows(
        table.read().select("medical_specialty", "efficiency_score"),
        [("Slow", 0.0), ("Quick", 100.0)],
    )


def test_csv_files_are_processed_regardless_of_mtime(spark, tmp_path):
    raw_layer = export_raw_csv(
        make_df(spark, [raw_row(1, diag_3="two\nlines")], schemas.RAW),
        str(tmp_path / "raw"),
    )
    refresh_departments(
        read_raw_stream(spark, raw_layer),
        str(tmp_path / "output"),
        LOW_THRESHOLD_SETTINGS,
    )
    content = max(
        (file.read_text() for file in (tmp_path / "raw").glob("*.csv")), key=len
    )
    for name in ("late.csv", "later.csv"):
        (tmp_path / "raw" / name).write_text(content)
        os.utime(tmp_path / "raw" / name, (0, datetime(2020, 1, 1).timestamp()))

    table = refresh_departments(
        read_raw_stream(spark, raw_layer, files_per_batch=1),
        str(tmp_path / "output"),
        LOW_THRESHOLD_SETTINGS,
    )
    assert (table.read().first().total_visits, len(table.versions())) == (3, 3)


def test_cohort_reaching_min_size_includes_earlier_batches(spark, deliver):
    raw_df = make_df(
        spark,
        [raw_row(1, age="a", insulin="Up")] * 2 + [raw_row(5, age="a", insulin="Up")],
        schemas.RAW,
    )
    for encounter_ids in ([1, 1, None], [5, 3]):
        visits = [
            make_visit(encounter_id=encounter_id, outcome="<30")
            for encounter_id in encounter_ids
        ]
        table = deliver(
            visits,
            schemas.CLEANED,
            refresh_risk_profile,
            raw=raw_df,
            settings=LOW_THRESHOLD_SETTINGS,
        )
    assert table.read().collect() == [("a", "Up", 3, 3, 3, 100.0, 100.0)]


def test_weekly_volume_includes_late_rows_and_quarantines_undated_rows(deliver):
    sunday = datetime(2024, 2, 25, 23, 59)
    deliver(
        [raw_row(1, discharged_at=sunday), raw_row(2)],
        schemas.RAW,
        refresh_weekly_volume,
    )
    late_row = raw_row(3, discharged_at=sunday, landed_at=datetime(2026, 1, 1))
    weekly_table, undated_table = deliver(
        [late_row, raw_row(4)], schemas.RAW, refresh_weekly_volume
    )
    assert weekly_table.read().collect() == [(date(2024, 2, 19), "Emergency", 2, 1, 0)]
    assert_rows(undated_table.read().select("encounter_id"), [(2,), (4,)])


def test_append_deduplicates_records_but_keeps_distinct_variants(deliver):
    deliver(
        [raw_row(1), raw_row(1, age="dropped anyway"), raw_row(2)],
        schemas.RAW,
        append_new_records,
    )
    cleaned_table = deliver(
        [raw_row(1), raw_row(2, readmitted=None)], schemas.RAW, append_new_records
    )
    assert_rows(
        cleaned_table.read().select("encounter_id", "readmitted"),
        [(1, "NO"), (2, "NO"), (2, None)],
    )


def test_upload_is_loaded_only_on_first_notice(spark, deliver):
    raw_df = make_df(
        spark,
        [raw_row(7, upload_id=upload_id) for upload_id in (1, 1, 2, 3)],
        schemas.RAW,
    )
    january = datetime(2024, 1, 1)
    june = datetime(2024, 6, 1)

    def run_loader(notices_df, output_folder):
        loader = NoticeLoader(spark, output_folder)
        loader.run(notices_df, raw_df)
        return loader

    deliver([(1, june, 2, "a.csv")] * 2, schemas.UPLOAD_NOTICES, run_loader)
    loader = deliver(
        [(upload_id, january, None, "b.csv") for upload_id in (1, 3, 4)],
        schemas.UPLOAD_NOTICES,
        run_loader,
    )
    assert_rows(
        loader.report(),
        [(1, 3, january, 2, 1), (3, 1, january, 1, 1), (4, 1, january, 0, 0)],
    )
    assert loader.cleaned.read().count() == 3


def test_superseded_correction_is_counted_but_does_not_undo_withdrawal(deliver):
    withdrawal = correction(5, 1, day=9, withdrawn=True)
    deliver([withdrawal], schemas.CORRECTIONS, apply_corrections)
    table = deliver(
        [withdrawal, correction(6, 1, day=2)], schemas.CORRECTIONS, apply_corrections
    )
    assert table.read().select(
        "correction_id", "withdrawn", "correction_count"
    ).collect() == [(5, True, 2)]


def test_correction_is_counted_once_after_crash_before_commit(
    deliver, deliver_and_crash
):
    deliver_and_crash(
        [correction(5, 1, day=9)] * 2, schemas.CORRECTIONS, apply_corrections
    )
    table = deliver([correction(5, 1, day=9)], schemas.CORRECTIONS, apply_corrections)
    assert table.read().select("correction_id", "correction_count").collect() == [
        (5, 1)
    ]


def test_upload_is_loaded_once_after_crash_before_commit(
    spark, deliver, deliver_and_crash
):
    june = datetime(2024, 6, 1)

    def run_loader(notices_df, output_folder):
        loader = NoticeLoader(spark, output_folder)
        loader.run(notices_df, make_df(spark, [raw_row(7, upload_id=1)], schemas.RAW))
        return loader

    deliver_and_crash([(1, june, 1, "a.csv")], schemas.UPLOAD_NOTICES, run_loader)
    loader = deliver([(1, june, 1, "a.csv")], schemas.UPLOAD_NOTICES, run_loader)
    assert loader.report().collect() == [(1, 2, june, 1, 1)]


def test_missing_value_alert_clears_when_valid_rows_arrive(deliver):
    missing_outcome_rows = [
        raw_row(1, upload_id=upload_id, readmitted="?") for upload_id in (1, 2)
    ] * 10
    assert deliver(missing_outcome_rows, schemas.RAW, watch_uploads).read().count() == 2
    alerts = deliver([raw_row(2, upload_id=1)] * 2, schemas.RAW, watch_uploads)
    assert alerts.read().collect() == [(2, "readmitted", 10, 10)]


def test_weekly_query_quarantines_undated_rows_with_all_columns(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "work_folder", lambda *_: str(tmp_path / "work"))
    undated_row = raw_row(1, patient_nbr=7, diag_3="pasted note")
    streams.stream_weekly_admission_volume(
        spark, write_tables(tmp_path, raw_encounters=[undated_row])
    )
    assert read_parquet_rows(tmp_path / "work/undated/batch=0") == [
        dict.fromkeys(schemas.RAW.names) | undated_row
    ]


def test_enrichment_prunes_unrelated_blocks(spark, deliver, tmp_path):
    raw_df = make_df(
        spark,
        [
            raw_row(encounter_id, age="a", insulin="Up")
            for encounter_id in (OLD, BETWEEN, NEW)
        ],
        schemas.RAW,
    )
    for encounter_ids in ([BETWEEN], [OLD, NEW]):
        visits = [
            make_visit(encounter_id=encounter_id) for encounter_id in encounter_ids
        ]
        table = deliver(
            visits,
            schemas.CLEANED,
            refresh_risk_profile,
            replay=False,
            raw=raw_df,
            settings=LOW_THRESHOLD_SETTINGS,
        )
        corrupt_partitions(tmp_path / "output", "block=1")
    assert table.read().select("age", "total_patients").collect() == [("a", 3)]


def test_deduplication_prunes_unrelated_blocks(deliver, tmp_path):
    deliver([raw_row(OLD), raw_row(BETWEEN)], schemas.RAW, append_new_records)
    corrupt_partitions(tmp_path / "output", "block=1")
    cleaned_table = deliver(
        [raw_row(OLD), raw_row(NEW)], schemas.RAW, append_new_records, replay=False
    )
    assert_rows(
        cleaned_table.read().select("encounter_id"), [(OLD,), (BETWEEN,), (NEW,)]
    )


def test_apply_corrections_prunes_unrelated_blocks(deliver, tmp_path):
    deliver(
        [correction(1, OLD, day=1), correction(2, BETWEEN, day=1)],
        schemas.CORRECTIONS,
        apply_corrections,
    )
    corrupt_partitions(tmp_path / "output", "block=1")
    next_batch = [correction(3, OLD, day=2), correction(4, NEW, day=2)]
    assert deliver(
        next_batch, schemas.CORRECTIONS, apply_corrections, replay=False
    ).commits()[-1]["blocks"] == [0, 2]


def test_notice_loader_prunes_unrelated_blocks(spark, deliver, tmp_path):
    old_id, middle_id, new_id = (block * UPLOAD_BLOCKS.width for block in (0, 1, 2))

    def run_loader(notices_df, output_folder):
        loader = NoticeLoader(spark, output_folder)
        loader.run(
            notices_df, read_parquet_stream(spark, str(tmp_path / "raw"), schemas.RAW)
        )
        return loader

    for landed_ids, notified_ids in [
        ([old_id, middle_id], [middle_id]),
        ([new_id], [old_id, new_id]),
    ]:
        rows = [raw_row(1, upload_id=upload_id) for upload_id in landed_ids]
        write_parquet_file(tmp_path / f"raw/{landed_ids[0]}.parquet", rows, schemas.RAW)
        loader = deliver(
            [{"upload_id": upload_id} for upload_id in notified_ids],
            schemas.UPLOAD_NOTICES,
            run_loader,
            replay=False,
        )
        corrupt_partitions(tmp_path / "output", "block=1")
    assert_rows(
        loader.cleaned.read().select("upload_id"), [(old_id,), (middle_id,), (new_id,)]
    )
