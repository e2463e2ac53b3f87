"""Test that the landing-to-dashboard pipeline stays efficient with many uploads."""

import gzip
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    physical_plan,
    raw_row,
    read_parquet_rows,
)
from wardsight import schemas
from wardsight.plans import serving
from wardsight.session import temporary_settings
from wardsight.sources import landed
from wardsight.sources.raw_layer import export_raw_csv


def test_uploads_land_as_regular_files_and_raw_exports_are_gzipped(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "wardsight.plans.sandbox.work_folder",
        lambda _, purpose: str(tmp_path / purpose),
    )
    dashboard_df = serving.landed_files_to_dashboard(spark, awkward_data)
    assert_matches_sql(
        dashboard_df, awkward_data, serving.LANDED_FILES_TO_DASHBOARD_SQL
    )

    landed_paths = list((tmp_path / "lake" / "landing").iterdir())
    expected_names = {
        f"export_{row['upload_id']}"
        for row in read_parquet_rows(f"{awkward_data}/upload_lines.parquet")
    }
    assert all(path.is_file() for path in landed_paths)
    assert {path.name.partition(".")[0] for path in landed_paths} == expected_names
    assert {path.suffix for path in (tmp_path / "raw").glob("part-*")} == {".gz"}


def test_small_uploads_use_binary_file_scan_instead_of_text_scan(
    spark, tmp_path, monkeypatch
):
    plans, original_staged = [], landed.staged

    def capture_plan(df, settings):
        plans.append(physical_plan(df, "simple"))
        return original_staged(df, settings)

    monkeypatch.setattr(landed, "staged", capture_plan)
    (tmp_path / "export_1.csv").write_text("encounter_id\n7\n")
    with landed.upload_lines(spark, str(tmp_path)) as lines_df:
        assert_rows(lines_df.drop("landed_at"), [(1, 1, "encounter_id"), (1, 2, "7")])
    assert "FileScan binaryFile" in plans[0] and "FileScan text" not in plans[0]


@pytest.mark.parametrize("line_end", [None, "\n", "\r\n", "|\u00e4"])
def test_whole_file_reader_matches_text_reader(spark, tmp_path, monkeypatch, line_end):
    # Synthetic input: every short sequence of line separators, byte order marks and invalid bytes.
    parts = [b"a", b"\r", b"\n", b"\xef\xbb\xbf", b"\xff", "|\u00e4".encode()]
    for upload_id, sequence in enumerate(
        sequence for size in range(4) for sequence in product(parts, repeat=size)
    ):
        (tmp_path / f"export_{upload_id}.csv").write_bytes(b"".join(sequence))

    def read_lines():
        with landed.upload_lines(spark, str(tmp_path), line_end) as lines_df:
            return sorted(
                lines_df.withColumn("line_text", F.hex("line_text")).collect()
            )

    whole_file_lines = read_lines()
    monkeypatch.setattr(landed, "WHOLE_FILE_BYTES", -1)
    assert whole_file_lines == read_lines()


def test_line_numbering_for_mixed_size_and_compressed_uploads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed, "WHOLE_FILE_BYTES", 100)
    (tmp_path / "mixed").mkdir()
    (tmp_path / "mixed/export_1.csv").write_text("1\n2")
    (tmp_path / "mixed/export_1.from_3.csv").write_text(
        "".join(f"{number}\r\n" for number in range(3, 3001))
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        with landed.upload_lines(spark, str(tmp_path / "mixed")) as lines_df:
            assert_rows(
                lines_df.drop("landed_at"),
                [(1, number, str(number)) for number in range(1, 3001)],
            )

    (tmp_path / "packed/file=export_2.csv").mkdir(parents=True)
    (tmp_path / "packed/file=export_2.csv/part-0.txt.gz").write_bytes(
        gzip.compress(b"a\nb\n")
    )
    with landed.upload_lines(spark, str(tmp_path / "packed")) as lines_df:
        assert_rows(lines_df.drop("landed_at"), [(2, 1, "a"), (2, 2, "b")])


def test_every_exported_csv_file_starts_with_header(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wardsight.sources.csv_writer.ROWS_PER_FILE", 3)
    monkeypatch.setattr("wardsight.sources.raw_layer.spread", lambda df: df.coalesce(2))
    texts = ["plain", None, "", "a,b", 'a"b', "two\nlines", " "] * 4
    raw_df = make_df(
        spark,
        [raw_row(encounter_id, race=text) for encounter_id, text in enumerate(texts)],
        schemas.RAW,
    )
    assert_rows(export_raw_csv(raw_df, str(tmp_path / "raw")).read(spark), raw_df)

    files = [
        path for path in (tmp_path / "raw").iterdir() if not path.name.startswith(".")
    ]
    assert len(files) >= len(texts) / 3 and {path.suffix for path in files} == {".csv"}
    assert {path.read_text().splitlines()[0] for path in files} == {
        ",".join(schemas.RAW.names)
    }
