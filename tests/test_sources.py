"""Tests for file I/O, catalog registration and tables with atomic commits."""

import os
import uuid
from contextlib import ExitStack
from datetime import UTC, datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    SPARK_ERRORS,
    assert_rows,
    get_file_mtimes,
    with_failing_partition,
    make_df,
    raw_row,
    corrupt_partitions,
    write_parquet_file,
)
from wardsight import schemas
from wardsight.operators.joins import KeySet
from wardsight.session import run_in_parallel, temporary_settings
from wardsight.sources import workspace
from wardsight.sources.catalog import create_namespace, register_folder
from wardsight.sources.journal import CommitLog
from wardsight.sources.key_blocks import KeyBlocks
from wardsight.sources.keyed_table import KeyedTable
from wardsight.sources.landed import export_uploads, upload_lines
from wardsight.sources.raw_layer import RawFormat, RawLayer, export_raw_csv
from wardsight.sources.tables import collect_configuration_rows, replace_folder, spread
from wardsight.sources.versioned_table import RollbackRefused, VersionedTable

KEY_VALUE_SCHEMA = StructType().add("key", "long").add("value", "string")
KEY_BLOCKS = KeyBlocks("key", width=10)


def test_raw_values_round_trip_through_csv(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    texts = [*EDGE_CASE_TEXTS, "\uffff\ufffe"]
    rows = [
        raw_row(2**62 + 1, race=text, readmitted=text, discharged_at=timestamp)
        for text in texts
    ]
    raw_df = make_df(spark, rows, schemas.RAW)
    assert_rows(export_raw_csv(raw_df, str(tmp_path / "raw")).read(spark), raw_df)
    with pytest.raises(SPARK_ERRORS, match="already exists"):
        export_raw_csv(raw_df, str(tmp_path / "raw"))


def test_compressed_append_preserves_existing_files(spark, tmp_path):
    raw_df = make_df(
        spark,
        [raw_row(1, race=text, readmitted=text) for text in EDGE_CASE_TEXTS * 20],
        schemas.RAW,
    )
    folder = tmp_path / "raw"
    export_raw_csv(raw_df, str(folder))
    mtimes_before = get_file_mtimes(folder)
    assert_rows(
        export_raw_csv(raw_df, str(folder), compressed=True, append=True).read(spark),
        raw_df.union(raw_df),
    )
    assert get_file_mtimes(folder) == mtimes_before
    csv_size, gzip_size = (
        sum(file.stat().st_size for file in folder.glob(pattern))
        for pattern in ("*.csv", "*.csv.gz")
    )
    assert 0 < gzip_size < csv_size / 4


def test_special_character_sequences_round_trip_through_csv(spark, tmp_path):
    special_chars = 'a ,"\\\r\n\t\0#\x1a\N{BYTE ORDER MARK}\N{LINE SEPARATOR}'
    texts = [
        "".join(characters)
        for length in range(4)
        for characters in product(special_chars, repeat=length)
    ]
    raw_df = make_df(
        spark, [raw_row(1, race=text, readmitted=text) for text in texts], schemas.RAW
    )
    result_df = export_raw_csv(raw_df, str(tmp_path / "raw")).read(spark)
    assert_rows(result_df.select("race", "readmitted"), zip(texts, texts))


def test_export_is_read_by_position_with_mtime_as_landed_at(spark, tmp_path):
    header = ",".join(name.replace("_", "-").title() for name in schemas.SOURCE_COLUMNS)
    file = tmp_path / "hospital.csv"
    mtime = datetime(2024, 11, 3, 9, 30)
    file.write_text(f"{header}\r\n{','.join(map(str, range(50)))}\r\n")
    os.utime(file, (0, mtime.replace(tzinfo=UTC).timestamp()))

    (row,) = RawLayer(str(tmp_path), RawFormat.EXPORT).read(spark).collect()
    assert (row.patient_nbr, row.age, row.readmitted, row.upload_id, row.landed_at) == (
        1,
        "4",
        "49",
        None,
        mtime,
    )
    with pytest.raises(SPARK_ERRORS):
        RawLayer(str(tmp_path), RawFormat.CSV).read(spark).collect()


def test_uploads_round_trip_through_part_files(spark, tmp_path):
    lines = [(1, number, f"line {number}") for number in range(1, 26)]
    lines += [
        (-2, 1, "\N{BYTE ORDER MARK}marked"),
        (-2, 2, ""),
        (-2, 9, "after a gap\r"),
    ]
    folder = tmp_path / "landing zone"
    export_uploads(
        make_df(spark, lines, schemas.UPLOAD_LINES), str(folder), lines_per_file=10
    )
    file_names = {file.name.removeprefix("file=") for file in folder.iterdir()}
    assert {"export_1.csv", "export_1.from_21.csv", "export_-2.from_9.csv"} < file_names
    with upload_lines(spark, str(folder), line_end="\n") as result_df:
        assert_rows(result_df.drop("landed_at"), lines)


def test_export_to_mounted_path_writes_one_file_per_upload(spark, tmp_path):
    lines_df = make_df(
        spark,
        [(1, 2, "\u00e4\r"), (1, 1, "a,b"), (1, 3, None), (2, 1, "")],
        schemas.UPLOAD_LINES,
    )
    folder = tmp_path / "landed 100%"
    with temporary_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        export_uploads(lines_df, str(folder))
    expected = {"export_1.csv": "a,b\n\u00e4\r\n\n".encode(), "export_2.csv": b"\n"}
    assert {file.name: file.read_bytes() for file in folder.iterdir()} == expected
    with pytest.raises(SPARK_ERRORS, match="already exists"):
        export_uploads(lines_df, str(folder))


def test_listing_partitioned_uploads_limits_task_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "wardsight.sources.files.Folder.mounted_path",
        lambda folder: None,
        raising=False,
    )
    sc = spark.sparkContext
    folder = str(tmp_path / "landed")
    job_group = uuid.uuid4().hex
    lines = [
        (upload_id, 1, f"header {upload_id}")
        for upload_id in range(40 + 4 * sc.defaultParallelism)
    ]
    export_uploads(make_df(spark, lines, schemas.UPLOAD_LINES), folder)

    def read_uploads():
        sc.setJobGroup(job_group, "read the uploads")
        with upload_lines(spark, folder) as result_df:
            assert_rows(result_df.drop("landed_at"), lines)

    run_in_parallel(spark, read_uploads)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        < len(lines) / 2
    )


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    (tmp_path / "export_5.csv").write_text(
        "".join(f"{number}\r\n" for number in range(1, 3001))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        with upload_lines(spark, str(tmp_path)) as result_df:
            assert_rows(
                result_df.drop("landed_at"),
                [(5, number, str(number)) for number in range(1, 3001)],
            )


def test_invalid_upload_file_name_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an upload\n")
    with pytest.raises(SPARK_ERRORS, match="notes.txt is not named"), upload_lines(
        spark, str(tmp_path)
    ):
        pass


def test_replace_folder_removes_stale_partitions(spark, tmp_path):
    replace_folder(
        make_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), str(tmp_path), "value"
    )
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert_rows(
            replace_folder(
                make_df(spark, [(2, "new")], KEY_VALUE_SCHEMA), str(tmp_path), "value"
            ),
            [(2, "new")],
        )


def test_registration_updates_schema_without_rewriting_data(spark, tmp_path, layers):
    folder = tmp_path / "my table"
    namespace = layers.cleaned_namespace
    write_parquet_file(folder / "a.parquet", [(1, "a")], KEY_VALUE_SCHEMA)
    assert register_folder(spark, str(folder), namespace, "pairs").added == (
        "key",
        "value",
    )

    write_parquet_file(
        folder / "a.parquet",
        [("1", 2.0)],
        StructType.fromDDL("key string, extra double"),
    )
    mtimes_before = get_file_mtimes(folder)
    registration = register_folder(spark, str(folder), namespace, "pairs")
    assert (registration.added, registration.removed, registration.retyped) == (
        ("extra",),
        ("value",),
        ("key",),
    )
    assert spark.table(registration.table).collect() == [("1", 2.0)]
    assert get_file_mtimes(folder) == mtimes_before


def test_registration_discovers_partitions_and_skips_hidden_folders(spark, layers):
    for folder in ("visits/month=1", "visits/month=2", "_runs"):
        write_parquet_file(
            Path(layers.curated_folder, folder, "a.parquet"),
            [(1, "a")],
            KEY_VALUE_SCHEMA,
        )
    assert [table.name for table in layers.register(spark)["curated"]] == ["visits"]
    assert_rows(spark.table(layers.curated_table("visits")), [(1, "a", 1), (1, "a", 2)])


def test_catalog_entry_is_preserved_when_only_files_change(spark, tmp_path, layers):
    def write_and_register(folder):
        write_parquet_file(
            tmp_path / folder / f"{uuid.uuid4().hex}.parquet",
            [(1, folder)],
            KEY_VALUE_SCHEMA,
        )
        return register_folder(
            spark, str(tmp_path / folder), layers.cleaned_namespace, "pairs"
        ).table

    table = write_and_register("old place")
    spark.sql(f"COMMENT ON TABLE {table} IS 'set by hand'")
    assert spark.table(write_and_register("old place")).count() == 2
    assert spark.catalog.getTable(table).description == "set by hand"
    assert spark.table(write_and_register("new place")).collect() == [(1, "new place")]


def test_registration_never_drops_a_managed_table(spark, tmp_path, layers):
    create_namespace(spark, layers.curated_namespace)
    spark.range(3).write.saveAsTable(layers.curated_table("precious"))
    with pytest.raises(ValueError, match="not an external table"):
        register_folder(
            spark, str(tmp_path), layers.curated_namespace, "precious", KEY_VALUE_SCHEMA
        )
    assert spark.table(layers.curated_table("precious")).count() == 3


def test_commit_log_retains_all_concurrent_appends(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    run_in_parallel(
        spark,
        *(
            lambda number=number: commit_log.append(number=number)
            for number in range(12)
        ),
    )
    assert sorted(
        record["number"] for record in CommitLog(spark, str(tmp_path)).records()
    ) == list(range(12))


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    assert table.publish(make_df(spark, [(1, "first")], KEY_VALUE_SCHEMA), "2024-01-01")
    with pytest.raises(SPARK_ERRORS):
        table.publish(
            with_failing_partition(make_df(spark, [(2, "broken")], KEY_VALUE_SCHEMA)),
            "2024-02-01",
        )
    assert VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read().collect() == [
        (1, "first")
    ]

    assert table.publish(
        make_df(spark, [(2, "second")], KEY_VALUE_SCHEMA), "2024-02-01"
    )
    assert not table.publish(
        make_df(spark, [(3, "repeated")], KEY_VALUE_SCHEMA), "2024-02-01"
    )
    assert_rows(
        table.read_all(), [(1, "first", "2024-01-01"), (2, "second", "2024-02-01")]
    )


def test_rollback_is_logged_and_preserves_data_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for version in ("1", "2"):
        table.publish(make_df(spark, [(0, version)], KEY_VALUE_SCHEMA), version)
    mtimes_before = get_file_mtimes(tmp_path)

    assert table.rollback("wrong input") == "1"
    with pytest.raises(RollbackRefused):
        table.rollback("once more")
    assert (table.read().first().value, table.read("2").first().value) == ("1", "2")
    assert [record["action"] for record in table.audit_log()] == [
        "publish",
        "publish",
        "rollback",
        "rollback_refused",
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, KEY_BLOCKS, max_change_folders=2
    )
    expected = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")]
    table.load(make_df(spark, expected, KEY_VALUE_SCHEMA))
    for updates, folders_read in [
        ({1: "e"}, 2),
        ({1: None, 3: "f"}, 3),
        ({3: "g"}, 1),
        ({1: "h"}, 2),
    ]:
        table.upsert(make_df(spark, updates.items(), KEY_VALUE_SCHEMA))
        expected = [row for row in expected if row[0] not in updates] + list(
            updates.items()
        )
        assert_rows(table.read(), expected)
        assert (
            sum("/block=0/" in file for file in table.read().inputFiles())
            == folders_read
        )
    assert_rows(
        table.read(KeySet(make_df(spark, [(1, ""), (3, "")], KEY_VALUE_SCHEMA), "key")),
        [(1, "h"), (3, "g")],
    )


def test_upsert_and_key_lookup_prune_unrelated_blocks(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, KEY_BLOCKS, max_change_folders=0
    )
    table.load(
        make_df(spark, [(key, "old") for key in (1, 2, 35, 57, 91)], KEY_VALUE_SCHEMA)
    )
    corrupt_partitions(tmp_path, "block=[35]")
    batch_df = make_df(spark, [(1, "new"), (99, "new")], KEY_VALUE_SCHEMA)
    table.upsert(batch_df)
    lookup_keys = KeySet(
        make_df(spark, [(key, "") for key in (1, 2, 91, 99)], KEY_VALUE_SCHEMA), "key"
    )
    assert_rows(
        table.read(lookup_keys), [(1, "new"), (2, "old"), (91, "old"), (99, "new")]
    )


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, KEY_BLOCKS)
    table.upsert(make_df(spark, [(1, "kept")], KEY_VALUE_SCHEMA), "batch")
    table.upsert(make_df(spark, [(1, "repeated")], KEY_VALUE_SCHEMA), "batch")
    with pytest.raises(SPARK_ERRORS):
        table.upsert(
            with_failing_partition(make_df(spark, [(1, "broken")], KEY_VALUE_SCHEMA))
        )
    assert table.read().collect() == [(1, "kept")]


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = Path(spark.conf.get(workspace.CHECKPOINT_DIR_SETTING))
    assert Path(workspace.work_folder(spark, "purpose")).parent == shared_folder
    df, metrics = workspace.materialize_with_metrics(spark.range(5), total=F.sum("id"))
    assert (df.count(), metrics) == (5, {"total": 10})
    assert str(shared_folder) in spark.sparkContext.getCheckpointDir()

    paths_before = set(shared_folder.iterdir())
    with workspace.staged(df) as staged_df:
        assert (
            staged_df.count() == 5
            and len(set(shared_folder.iterdir()) - paths_before) == 1
        )
    assert set(shared_folder.iterdir()) == paths_before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)


def test_configuration_table_over_row_limit_raises(spark):
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_configuration_rows(spark.range(4), limit=3)


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df) is df


def test_overlapping_temporary_settings_restore_original_config(spark):
    config_key = "spark.sql.files.openCostInBytes"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(temporary_settings(spark, {config_key: 1}))
        second.enter_context(temporary_settings(spark, {config_key: 2}))
        first.close()
        assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key, None) is None
