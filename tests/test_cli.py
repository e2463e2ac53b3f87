"""CLI tests against a small data lake seeded with a synthetic hospital export."""

import json
import os
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from tests.support import (
    LANDED_AT,
    correction,
    get_file_mtimes,
    read_parquet_rows,
    make_visit,
    write_parquet_file,
)
from wardsight import schemas
from wardsight.cli import build_parser, main
from wardsight.commands import COMMANDS

VISITS = [
    *[make_visit("Cardiology", "2", "NO", age="[50-60)", insulin="No")] * 100,
    *[
        make_visit("Nephrology", "6", outcome, age="[20-30)", insulin="Up")
        for outcome in ("<30", "NO")
    ]
    * 50,
]
LOW_THRESHOLD_ARGS = [
    "--set",
    "min_department_visits=50",
    "--set",
    "min_report_visits=50",
]


def write_export(path: Path) -> None:
    records = (
        visit | {"encounter_id": index, "patient_nbr": index}
        for index, visit in enumerate(VISITS)
    )
    lines = [
        schemas.SOURCE_COLUMNS,
        *(
            [record.get(name, "") for name in schemas.SOURCE_COLUMNS]
            for record in records
        ),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(",".join(map(str, line)) + "\n" for line in lines))
    os.utime(path, (0, LANDED_AT.timestamp()))


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Create a data lake, run a full refresh and return its root directory."""
    root = tmp_path_factory.mktemp("lake")
    write_export(root / "raw/hospital.csv")
    assert (
        main(
            [
                "refresh",
                "--lake",
                str(root),
                "--prefix",
                "refreshed_",
                *LOW_THRESHOLD_ARGS,
            ]
        )
        == 0
    )
    return root


@pytest.fixture
def run(lake, capsys):
    """Provide a CLI runner that returns stdout. A unique prefix per call simulates a new session's empty catalog."""

    def run_command(*args, status=0, root=lake):
        capsys.readouterr()
        common_args = [
            "--lake",
            str(root),
            "--prefix",
            f"lake_{uuid.uuid4().hex}_",
            *LOW_THRESHOLD_ARGS,
        ]
        assert main([*map(str, args), *common_args]) == status
        return capsys.readouterr().out

    return run_command


def choices(command):
    return COMMANDS[command][1]["name"]["choices"]


def test_refresh_logs_every_stage(run):
    stages = [
        record["stage"]
        for record in json.loads(run("runs"))
        if record["job_name"] == "full_refresh"
    ]
    assert stages[:2] == ["raw_files", "cleaned_layer"] and stages[4:] == [
        "validation",
        "registration",
    ]
    assert set(stages[2:4]) == {"operations_kpis", "readmission_kpis"}


def test_running_stages_individually_matches_full_refresh(run, lake, tmp_path):
    path_args = ["--cleaned", tmp_path / "cleaned", "--curated", tmp_path / "curated"]
    run("clean", *path_args)
    assert json.loads(run("operations-kpis", *path_args)) == {
        "input_rows": 200,
        "unlabelled_rows": 0,
    }
    run("readmission-kpis", "nightly", *path_args)
    assert len(json.loads(run("register", *path_args))) == 6
    assert "false" not in run("validate", *path_args)
    curated_dirs = (tmp_path / "curated", *(lake / "curated/_refreshes").iterdir())
    for name in schemas.CURATED_TABLES:
        stepwise_rows, full_refresh_rows = (
            sorted(read_parquet_rows(path / name), key=str) for path in curated_dirs
        )
        assert stepwise_rows == full_refresh_rows


@pytest.mark.parametrize("name", choices("report"))
def test_every_report_returns_rows(run, tmp_path, name):
    run("report", name, "--output", tmp_path / "report")
    assert read_parquet_rows(tmp_path / "report")


def test_sql_resolves_unqualified_curated_table_names(spark, run):
    output = run(
        "sql",
        "SELECT medical_specialty FROM readmission_by_department WHERE readmit_30_day_rate_pct > 7.9",
    )
    assert "Nephrology" in output and "Cardiology" not in output
    assert spark.catalog.currentDatabase() == "default"


def test_failed_quality_gate_prints_report_and_exits_nonzero(run, lake):
    rule = ("no counts missing", "num_procedures", "nulls", 0.0, True)
    write_parquet_file(
        lake / "inputs/quality_rules/rules.parquet", [rule], schemas.QUALITY_RULES
    )
    assert "no counts missing" in run("gate", status=1)


def test_rollback_fails_without_previous_version(run):
    run("publish", "2024-01-01")
    assert (
        "_refreshes"
        in json.loads(run("rollback", "readmission_by_age", "wrong input"))["current"]
    )
    run("rollback", "readmission_by_age", "once more", status=1)


def test_all_readers_see_previous_version_after_rollback(run, tmp_path):
    def get_visit_counts():
        output_dir = tmp_path / uuid.uuid4().hex
        run(
            "sql",
            "SELECT * FROM readmission_by_department",
            "--output",
            output_dir / "sql",
            root=tmp_path,
        )
        run("report", "excess", "--output", output_dir / "report", root=tmp_path)
        run("feeds", root=tmp_path)
        visit_counts = {
            row["total_visits"]
            for name in ("sql", "report")
            for row in read_parquet_rows(output_dir / name)
        }
        return visit_counts | {
            row["bubble_size"]
            for row in read_parquet_rows(tmp_path / "feeds/stay_vs_readmission")
        }

    for version in ("2024-01-01", "2024-02-01"):
        write_export(tmp_path / f"raw/{version}.csv")
        run("clean", root=tmp_path)
        run("publish", version, root=tmp_path)
    assert get_visit_counts() == {200}
    run("rollback", "readmission_by_department", "sent twice", root=tmp_path)
    run("publish", "2024-02-01", root=tmp_path)
    assert get_visit_counts() == {100}
    changes = [
        record["change"] for record in json.loads(run("versions", root=tmp_path))
    ]
    assert changes == ["publish", "publish", "rollback"]


def test_ingested_rows_are_combined_with_raw_exports_by_default(run, tmp_path):
    def query_max_visits():
        return run(
            "sql",
            "SELECT max(total_visits) FROM readmission_by_department",
            root=tmp_path,
        )

    write_export(tmp_path / "raw/hospital.csv")
    run("stream", "departments", root=tmp_path)
    assert " 100|" in query_max_visits()
    for week, refresh_args in enumerate([["refresh"], ["stream", "departments"]], 2):
        write_export(tmp_path / f"landing/week-{week}/export_1.csv")
        run("ingest", f"week-{week}", root=tmp_path)
        run(*refresh_args, root=tmp_path)
        assert f" {100 * week}|" in query_max_visits()
    assert "excess_readmissions" in run("deliver", "week-3", root=tmp_path)
    assert " 300|" in query_max_visits()


def test_feeds_worklist_and_profile_commands(run):
    assert "rate_by_insulin" in run("feeds")
    assert json.loads(run("worklist")) == {"patients": 100}
    assert "mostly_missing" in run("profile", "column-choice")


def test_landed_files_are_ingested_and_streamed_to_table(run, lake, tmp_path):
    write_export(lake / "landing/week-1/export_1.csv")
    raw_layer_args = ["--raw", tmp_path, "--raw-format", "parquet"]
    assert json.loads(run("ingest", "week-1", *raw_layer_args)) == {
        "loaded_lines": 200,
        "rejected_lines": 0,
    }
    run("stream", "departments", *raw_layer_args)
    assert [
        row["total_visits"] for row in read_parquet_rows(lake / "streams/departments")
    ] == [100, 100]


@pytest.mark.parametrize(
    "name", [name for name in choices("stream") if name != "departments"]
)
def test_non_department_streams_resolve_input_tables(run, lake, name):
    inputs = {
        "encounters": make_visit(encounter_id=1),
        "encounter_corrections": correction(1, 1, day=1),
        "upload_notices": (1, LANDED_AT, 200, "hospital.csv"),
    }
    for table, row in inputs.items():
        write_parquet_file(
            lake / "inputs" / table / "first.parquet",
            [row],
            schemas.INPUT_TABLES[table],
        )
    run("stream", name)
    assert get_file_mtimes(lake / "streams" / name)


@pytest.mark.parametrize(
    ("arguments", "folder"),
    [
        (["quarantine"], "screened"),
        (["drift"], "drift/report"),
        (["setting-reports"], "setting_reports/reports"),
        (["backfill-months", "2000-01-01"], "monthly_visits"),
        (
            ["publish-quarters"],
            "versioned/readmission_by_department/version=2024-04-01",
        ),
        (["train", "risk"], "models/risk"),
        (["train", "segments"], "models/segments"),
    ],
)
def test_job_writes_to_its_output_directory(run, lake, arguments, folder):
    write_parquet_file(
        lake / "inputs/kpi_settings/all.parquet",
        [("any", 1, 1, 7.9, 0.5, 80.0, 50.0)],
        schemas.KPI_SETTINGS,
    )
    run(*arguments)
    assert get_file_mtimes(lake / folder)


def test_saved_model_reproduces_training_predictions(run, lake, tmp_path):
    run("train", "stay")
    run("predict", "stay", "--output", tmp_path / "again")
    expected = read_parquet_rows(lake / "models/stay/predictions")
    actual = read_parquet_rows(tmp_path / "again")
    assert sorted(expected, key=str) == sorted(actual, key=str) and len(actual) == len(
        VISITS
    )


def test_corrections_table_is_initialized_from_cleaned_layer(run, tmp_path):
    write_parquet_file(
        tmp_path / "batch.parquet",
        [correction(1, 0, day=1, withdrawn=True)],
        schemas.CORRECTIONS,
    )
    assert json.loads(run("correct", tmp_path / "batch.parquet"))["withdrawn"] == 1


@pytest.mark.usefixtures("spark")
def test_named_query_runs_against_data_directory(awkward_data, capsys):
    assert main(["query", "volume_by_admission_label", awkward_data]) == 0
    assert "Emergency" in capsys.readouterr().out


def test_parser_casts_setting_values_and_rejects_unknown_keys():
    override_args = [
        "--set",
        "stay_weight=1",
        "--set",
        'admission_labels={"1": "Walk-in"}',
    ]
    options = build_parser().parse_args(
        ["refresh", "--lake", "anywhere", *override_args]
    )
    assert options.set == [("stay_weight", 1.0), ("admission_labels", {1: "Walk-in"})]
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["refresh", "--lake", "anywhere", "--set", "colour=red"]
        )


def test_package_runs_as_module():
    command = [sys.executable, "-m", "wardsight", "queries"]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=120,
    )
    assert "readmission_by_department" in json.loads(result.stdout)
