"""Tests for batch job output after a successful run, a rerun and a failure."""

from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    SPARK_ERRORS,
    assert_rows,
    get_file_mtimes,
    with_failing_partition,
    make_df,
    raw_row,
    corrupt_partitions,
    read_parquet_rows,
    make_visit,
    write_parquet_file,
)
from wardsight import schemas
from wardsight.jobs import backfill, checks, curated, drift, history, publishing
from wardsight.jobs.cleaned_layer import prune_columns_by_profile, run_cleaning_job
from wardsight.jobs.full_refresh import run_full_refresh
from wardsight.jobs.ingest import ingest_uploads
from wardsight.jobs.inventory import build_column_inventory
from wardsight.jobs.resumable_refresh import ResumableRefresh, make_curated_builders
from wardsight.jobs.run_log import read_logged_stages
from wardsight.operators.departments import stay_by_department
from wardsight.schemas import (
    ADMISSION_TABLE,
    AGE_TABLE,
    CURATED_TABLES,
    DEPARTMENT_TABLE,
    RISK_TABLE,
    STAY_TABLE,
)
from wardsight.settings import KpiSettings
from wardsight.sources.raw_layer import RawFormat, RawLayer, export_raw_csv
from wardsight.sources.tables import MAX_CONFIGURATION_ROWS
from wardsight.sources.versioned_table import VersionedTable

LOW_THRESHOLD_SETTINGS = KpiSettings(
    min_department_visits=2,
    min_report_visits=2,
    min_cohort_visits=2,
    min_label_visits=2,
)

RAW_ROWS = [
    raw_row(1, age="[0-10)", insulin="No", weight="?", num_procedures=-1),
    raw_row(1, age="[10-20)", insulin="Up", weight=" ", landed_at=datetime(2024, 7, 1)),
    raw_row(2, age="[10-20)", insulin="Up", weight="[50-75)"),
    raw_row(9, age="[90-100)", insulin="No"),
]
VISITS = [
    make_visit("Cardiology", "2", "NO", encounter_id=1),
    make_visit("Cardiology", "4", "NO", encounter_id=2),
    make_visit("Nephrology", "6", "<30", encounter_id=2),
    make_visit("Nephrology", "n/a", ">30", encounter_id=3, admission_type_id="99"),
]


@pytest.fixture
def raw(spark):
    return make_df(spark, RAW_ROWS, schemas.RAW)


@pytest.fixture
def encounters(spark):
    return make_df(spark, VISITS, schemas.CLEANED)


def read_stage_outcomes(spark, output_dir):
    return [
        (record["stage"], record["outcome"])
        for record in read_logged_stages(spark, str(output_dir))
    ]


def test_ingest_loads_valid_lines_and_preserves_rejected_line_text(spark, tmp_path):
    (tmp_path / "landed").mkdir()
    # Two of the lines are intentionally invalid.
    (tmp_path / "landed/export_4.csv").write_text(
        'age,encounter_id,num_procedures\n"a,b",7.0,2\nc,none,1\n"d,8,1\n'
    )
    source_mtimes = get_file_mtimes(tmp_path / "landed")
    raw_layer = RawLayer(str(tmp_path / "raw"), RawFormat.PARQUET)
    _, rejected_df = ingest_uploads(
        spark, str(tmp_path / "landed"), raw_layer, str(tmp_path / "bad")
    )

    (row,) = raw_layer.read(spark).collect()
    assert (row.upload_id, row.encounter_id, row.age, row.num_procedures, row.race) == (
        4,
        7,
        "a,b",
        2,
        None,
    )
    assert row.landed_at is not None
    expected_rejects = [(3, "bad_id", "c,none,1"), (4, "malformed", '"d,8,1')]
    assert_rows(rejected_df.select("line_no", "status", "line_text"), expected_rejects)
    assert get_file_mtimes(tmp_path / "landed") == source_mtimes


def test_reingesting_overwrites_only_the_same_delivery(spark, tmp_path):
    raw_layer = RawLayer(str(tmp_path / "raw"), RawFormat.EXPORT)
    for encounter_id, delivery in enumerate(["monday", "tuesday", "monday"]):
        (tmp_path / delivery).mkdir(exist_ok=True)
        (tmp_path / delivery / "export_1.csv").write_text(
            f"encounter_id\n{encounter_id}\n"
        )
        ingest_uploads(
            spark, str(tmp_path / delivery), raw_layer, str(tmp_path / "bad")
        )
    assert_rows(raw_layer.read(spark).select("encounter_id"), [(1,), (2,)])


def test_cleaning_reports_quality_issues_and_preserves_rows_across_reruns_and_failures(
    spark, raw, layers, tmp_path
):
    raw_layer = export_raw_csv(raw, str(tmp_path / "raw"))
    source_mtimes = get_file_mtimes(raw_layer.folder)
    for _ in range(2):
        table_name = run_cleaning_job(
            spark, raw_layer, layers.cleaned_folder, layers.cleaned_namespace
        )
    assert get_file_mtimes(raw_layer.folder) == source_mtimes
    (tmp_path / "raw/wrong.csv").write_text("not,the,columns\n1,2,3\n")
    with pytest.raises(SPARK_ERRORS):
        run_cleaning_job(
            spark, raw_layer, layers.cleaned_folder, layers.cleaned_namespace
        )
    assert_rows(spark.table(table_name), raw.select(*schemas.CLEANED_COLUMNS))

    profile_dir = Path(layers.cleaned_folder, "_profile")
    missing_rates = {
        row["column_name"]: row["missing_share"]
        for row in read_parquet_rows(profile_dir / "missing_shares")
    }
    negative_columns = {
        row["column_name"]
        for row in read_parquet_rows(profile_dir / "numeric_ranges")
        if row["negative_count"]
    }
    assert (
        len(missing_rates),
        missing_rates["weight"],
        missing_rates["age"],
        missing_rates["num_procedures"],
    ) == (50, 0.75, 0.0, 0.75)
    assert negative_columns == {"num_procedures"}
    assert read_parquet_rows(profile_dir / "repeated_ids") == [
        {"encounter_id": 1, "row_count": 2}
    ]


def test_pruning_writes_only_required_and_informative_columns(raw, tmp_path):
    prune_columns_by_profile(raw, str(tmp_path))
    rows = read_parquet_rows(tmp_path)
    assert len(rows) == len(RAW_ROWS) and rows[0].keys() == {
        *schemas.CLEANED_COLUMNS,
        "age",
        "insulin",
    }


def test_operations_job_overwrites_output_and_logs_each_run(
    spark, encounters, tmp_path
):
    def run_job(df, job_name, settings=LOW_THRESHOLD_SETTINGS):
        df.createOrReplaceTempView("operations_input")
        return curated.run_operations_job(
            spark, job_name, "operations_input", str(tmp_path), settings
        )

    with pytest.raises(SPARK_ERRORS):
        run_job(with_failing_partition(encounters), "broken")
    run_job(make_df(spark, [make_visit("Earlier")], schemas.CLEANED), "earlier")
    metrics = run_job(
        encounters,
        "nightly",
        KpiSettings(min_label_visits=2, admission_labels={1: "Walk-in"}),
    )

    stays_df, admissions_df = curated.read_curated(
        spark, str(tmp_path), curated.OPERATIONS_TABLES
    ).values()
    assert_rows(stays_df, [("Cardiology", 3.0, 2), ("Nephrology", 6.0, 2)])
    assert_rows(admissions_df, [("Walk-in", 3), ("Other", 1)])
    failed_run, _, nightly_run = read_logged_stages(spark, str(tmp_path))
    assert (failed_run["outcome"], nightly_run["outcome"], nightly_run["job_name"]) == (
        "failed",
        "succeeded",
        "nightly",
    )
    assert metrics == nightly_run["figures"] == {"input_rows": 4, "unlabelled_rows": 1}


def test_readmission_job_reports_join_metrics(spark, encounters, raw, tmp_path):
    encounters.withColumn(
        "encounter_id", F.col("encounter_id").cast("string")
    ).createOrReplaceTempView("text_ids")
    raw_layer = export_raw_csv(raw, str(tmp_path / "raw"))
    curated_dir = str(tmp_path / "curated")
    metrics = curated.run_readmission_job(
        spark, "nightly", "text_ids", raw_layer, curated_dir, LOW_THRESHOLD_SETTINGS
    )

    assert metrics == {"input_rows": 4, "unmatched_rows": 1, "repeated_raw_ids": 1}
    tables = curated.read_curated(spark, curated_dir, curated.READMISSION_TABLES)
    assert_rows(tables[RISK_TABLE], [("[10-20)", "Up", 3, 1, 1, 33.3, 33.3)])
    assert_rows(tables[AGE_TABLE], [("[10-20)", 3, 1, 33.3), (None, 1, 0, 0.0)])


def test_task_retries_do_not_change_results(spark, tmp_path):
    @F.udf("long")
    def fail_on_first_attempt(row_id):
        if row_id % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose.")
        return row_id // 2

    encounters_df = (
        spark.range(100, numPartitions=2)
        .select(fail_on_first_attempt("id").alias("encounter_id"))
        .to(schemas.CLEANED)
    )
    accepted_df, quarantined_df = checks.quarantine_encounters(
        encounters_df, str(tmp_path)
    )
    assert accepted_df.isEmpty()
    assert_rows(
        quarantined_df.select("encounter_id"), [(row_id // 2,) for row_id in range(100)]
    )


def test_full_refresh_stops_at_first_failed_stage(spark, layers, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/wrong.csv").write_text("not,the,columns\n1,2,3\n")
    with pytest.raises(SPARK_ERRORS):
        run_full_refresh(spark, RawLayer(str(tmp_path / "raw")), layers)
    assert read_stage_outcomes(spark, layers.curated_folder) == [
        ("raw_files", "failed")
    ]
    assert not get_file_mtimes(layers.cleaned_folder) and not get_file_mtimes(
        layers.curated_folder
    )


def test_validation_detects_each_kind_of_corruption(spark, encounters, raw, tmp_path):
    curated.write_curated_tables(encounters, raw, str(tmp_path), LOW_THRESHOLD_SETTINGS)
    invalid_rows = {
        STAY_TABLE: ("Cardiology", 1.0, 0),
        ADMISSION_TABLE: ("Surplus", 1),
        DEPARTMENT_TABLE: {
            "medical_specialty": "Impossible",
            "total_visits": 0,
            "efficiency_score": 100.1,
        },
        AGE_TABLE: ("More than all", 0, 1, None),
    }
    for name, row in invalid_rows.items():
        write_parquet_file(
            tmp_path / name / "extra.parquet", [row], CURATED_TABLES[name]
        )

    with pytest.raises(checks.CheckFailedError) as exc_info:
        checks.run_validation(encounters, raw, str(tmp_path), LOW_THRESHOLD_SETTINGS)
    results = {
        row.table_name: (row.bad_rows, row.passed)
        for row in exc_info.value.report.collect()
    }
    assert [results[name] for name in CURATED_TABLES] == [
        (2, False),
        (0, False),
        (1, False),
        (0, True),
        (1, False),
    ]
    assert read_stage_outcomes(spark, tmp_path) == [("validation", "failed")]


def test_failed_quality_gate_blocks_curated_writes(spark, encounters, raw, tmp_path):
    def run_refresh(blocking):
        rules_df = make_df(
            spark,
            [("repeated ids", "encounter_id", "repeats", 0.2, blocking)],
            schemas.QUALITY_RULES,
        )
        return checks.run_gated_refresh(
            rules_df, encounters, raw, str(tmp_path), LOW_THRESHOLD_SETTINGS
        )

    with pytest.raises(checks.CheckFailedError, match="repeated ids"):
        run_refresh(blocking=True)
    assert {folder.name for folder in tmp_path.iterdir()} == {"_reports", "_runs"}
    assert run_refresh(blocking=False).collect() == [
        ("repeated ids", 1, 0.25, "warn", True)
    ]
    assert {folder.name for folder in tmp_path.iterdir()} > CURATED_TABLES.keys()


def test_union_of_accepted_and_quarantined_rows_equals_latest_input(
    spark, encounters, tmp_path
):
    checks.quarantine_encounters(
        make_df(spark, [make_visit("Earlier", encounter_id=5)], schemas.CLEANED),
        str(tmp_path),
    )
    accepted_df, quarantined_df = checks.quarantine_encounters(
        encounters, str(tmp_path)
    )
    assert_rows(accepted_df.unionByName(quarantined_df.drop("reasons")), encounters)
    assert_rows(
        quarantined_df.select("reasons"),
        [("repeated_id",), ("repeated_id",), ("bad_stay,bad_admission",)],
    )


def test_feeds_and_inventory_read_from_stored_tables(
    spark, encounters, raw, layers, tmp_path
):
    curated.write_curated_tables(
        encounters, raw, layers.curated_folder, LOW_THRESHOLD_SETTINGS
    )
    extra_file = Path(layers.curated_folder, AGE_TABLE, "extra.parquet")
    write_parquet_file(
        extra_file, [("Only stored", 1, 1, 100.0)], CURATED_TABLES[AGE_TABLE]
    )

    publishing.publish_feeds(spark, layers.curated_folder, str(tmp_path / "feeds"))
    feeds = {
        folder.name: {
            row["category"]: row["measure_value"] for row in read_parquet_rows(folder)
        }
        for folder in (tmp_path / "feeds").iterdir()
    }
    assert len(feeds) == 6
    assert feeds["rate_by_age"] == {"[10-20)": 33.3, None: 0.0, "Only stored": 100.0}
    assert feeds["rate_by_insulin"] == {"Up": 33.3, "Unknown": 0.0}
    inventory = build_column_inventory(spark, layers.register(spark)).collect()
    assert (AGE_TABLE, "age", "curated", "string", 3, 2, True) in inventory


def test_setting_reports_include_their_parameters(spark, encounters, tmp_path):
    setting_rows = [
        {
            name: ({"setting_name": label} | asdict(settings))[name]
            for name in schemas.KPI_SETTINGS.names
        }
        for label, settings in [
            ("too long for a folder " * 12, LOW_THRESHOLD_SETTINGS),
            ("standard", KpiSettings()),
        ]
    ]
    publishing.publish_setting_reports(
        encounters, make_df(spark, setting_rows, schemas.KPI_SETTINGS), str(tmp_path)
    )
    assert [
        row.items() > setting_rows[0].items()
        for row in read_parquet_rows(tmp_path / "reports")
    ] == [True, True]
    assert read_parquet_rows(tmp_path / "settings") == setting_rows


def test_settings_and_rules_can_exceed_configuration_row_limit(
    spark, encounters, raw, tmp_path
):
    names_df = spark.range(MAX_CONFIGURATION_ROWS + 1).select(
        F.col("id").cast("string").alias("name")
    )
    settings_df = names_df.selectExpr(
        "name", "1L", "1L", "7.9D", "0.5D", "80D", "50D"
    ).toDF(*schemas.KPI_SETTINGS.names)
    assert (
        publishing.publish_setting_reports(
            encounters, settings_df, str(tmp_path)
        ).count()
        == 2 * names_df.count()
    )

    rules_df = names_df.selectExpr(
        "name", "'encounter_id'", "'repeats'", "0D", "true"
    ).toDF(*schemas.QUALITY_RULES.names)
    with pytest.raises(checks.CheckFailedError, match="and more") as exc_info:
        checks.run_gated_refresh(rules_df, encounters, raw, str(tmp_path / "curated"))
    assert exc_info.value.report.count() == names_df.count()


@pytest.mark.parametrize("failed_stage", ["quality_gate", "validation"])
def test_failed_refresh_leaves_previous_tables_readable(
    spark, raw, layers, tmp_path, failed_stage
):
    def inject_extra_row(folder):
        write_parquet_file(
            Path(folder, ADMISSION_TABLE, "extra.parquet"),
            [("Surplus", 1)],
            CURATED_TABLES[ADMISSION_TABLE],
        )

    run_full_refresh(
        spark,
        export_raw_csv(raw, str(tmp_path / "first")),
        layers,
        LOW_THRESHOLD_SETTINGS,
    )
    rules_df = make_df(
        spark,
        [("repeated ids", "encounter_id", "repeats", 0.3, True)],
        schemas.QUALITY_RULES,
    )
    failure_kwargs = (
        {"rules": rules_df}
        if failed_stage == "quality_gate"
        else {"before_validation": inject_extra_row}
    )
    with pytest.raises(checks.CheckFailedError):
        run_full_refresh(
            spark,
            export_raw_csv(raw.union(raw), str(tmp_path / "second")),
            layers,
            LOW_THRESHOLD_SETTINGS,
            **failure_kwargs,
        )

    assert read_stage_outcomes(spark, layers.curated_folder)[-1] == (
        failed_stage,
        "failed",
    )
    assert_rows(spark.table(layers.curated_table(STAY_TABLE)), [("Cardiology", 3.0, 4)])
    assert_rows(
        curated.read_curated(spark, layers.curated_folder)[STAY_TABLE],
        [("Cardiology", 3.0, 4)],
    )


def test_interrupted_refresh_resumes_without_rewriting_completed_tables(
    spark, encounters, raw, tmp_path
):
    builders = make_curated_builders(encounters, raw, LOW_THRESHOLD_SETTINGS)
    table_names = list(CURATED_TABLES)
    failing_builders = {
        **builders,
        DEPARTMENT_TABLE: lambda: with_failing_partition(builders[DEPARTMENT_TABLE]()),
    }
    with pytest.raises(SPARK_ERRORS):
        ResumableRefresh(spark, str(tmp_path), "2024-01-01").run(failing_builders)

    resumed_refresh = ResumableRefresh(spark, str(tmp_path), "2024-01-01")
    completed_mtimes = get_file_mtimes(tmp_path / STAY_TABLE)
    assert resumed_refresh.tables[DEPARTMENT_TABLE].current_version() is None
    assert resumed_refresh.run(builders) == table_names[2:]
    assert resumed_refresh.run(failing_builders) == []
    assert get_file_mtimes(tmp_path / STAY_TABLE) == completed_mtimes
    attempts = [1, 1, 2, 2, 2]
    row_counts = [2, 2, 2, 1, 2]
    visits = [4, 4, 4, 3, 4]
    readmits = [None, None, 1, 1, 1]
    assert_rows(
        resumed_refresh.summary(),
        zip(table_names, attempts, row_counts, visits, readmits),
    )


def test_new_rows_do_not_modify_published_versions(spark, raw, tmp_path):
    table = VersionedTable(spark, str(tmp_path), CURATED_TABLES[STAY_TABLE])
    history.publish_quarterly_versions(
        raw, table, stay_by_department, until=date(2024, 9, 30)
    )
    assert table.versions() == ["2024-04-01"]
    first_version_mtimes = get_file_mtimes(tmp_path)

    history.publish_quarterly_versions(raw, table, stay_by_department)
    assert get_file_mtimes(tmp_path / "version=2024-04-01") == first_version_mtimes
    versions_df = history.read_version_history(table).select(
        "as_of", "total_visits", "is_current"
    )
    assert_rows(
        versions_df, [(date(2024, 4, 1), 3, False), (date(2024, 10, 1), 4, True)]
    )


def test_backfill_rewrites_only_partitions_with_late_arriving_rows(spark, tmp_path):
    january = datetime(2024, 1, 1)
    february = datetime(2024, 2, 1)
    late_arrival = datetime(2025, 1, 1)
    on_time_rows = [
        raw_row(1, discharged_at=january),
        raw_row(2, discharged_at=february),
    ]
    late_rows = [
        raw_row(3, discharged_at=january, landed_at=late_arrival),
        raw_row(4, landed_at=late_arrival),
    ]
    backfill.upsert_delivery(
        make_df(spark, on_time_rows, schemas.RAW),
        str(tmp_path),
        "first",
        late_arrival.date(),
    )
    corrupt_partitions(tmp_path / "_counts", "discharge_month=2024-02-01")
    february_mtimes = get_file_mtimes(tmp_path / "discharge_month=2024-02-01")

    for _ in range(2):
        rewritten_months = backfill.upsert_delivery(
            make_df(spark, late_rows, schemas.RAW),
            str(tmp_path),
            "second",
            late_arrival.date(),
        )
        assert rewritten_months == [january.date(), None]
    assert (
        february_mtimes
        and get_file_mtimes(tmp_path / "discharge_month=2024-02-01") == february_mtimes
    )
    monthly_df = backfill.read_monthly_visits(spark, str(tmp_path)).select(
        "discharge_month", "total_visits", "rewritten"
    )
    assert_rows(
        monthly_df,
        [(january.date(), 2, True), (february.date(), 1, False), (None, 1, True)],
    )


def test_drift_report_compares_new_month_with_stored_profiles(spark, tmp_path):
    def update_report(month, races, until=None):
        rows = [
            raw_row(1, race=race, landed_at=datetime(2024, month, 9)) for race in races
        ]
        report_df = drift.update_drift_report(
            make_df(spark, rows, schemas.RAW), str(tmp_path), until
        )
        return report_df.filter("column_name = 'race'").drop("column_name")

    january_row = (date(2024, 1, 1), 4, 0, 2, 4, None)
    march_row = (date(2024, 3, 1), 2, 4, 1, 1, 0.75)
    assert_rows(update_report(1, ["a", "a", "a", None]), [january_row])
    assert_rows(update_report(3, ["b"], until=date(2024, 3, 31)), [january_row])
    assert_rows(update_report(3, ["b", None]), [january_row, march_row])
