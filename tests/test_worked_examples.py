"""Test queries on small synthetic datasets against results calculated by hand from each query's specification."""

import math
from datetime import date, datetime

import pytest

from tests.support import LANDED_AT, assert_rows, raw_row, make_visit, write_tables
from wardsight.plans.index import discover_queries
from wardsight.schemas import SOURCE_COLUMNS


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name].run(
        spark, write_tables(tmp_path, **tables)
    )


def visits(
    department: str, count: int, readmissions: int = 0, stay: int = 3, **overrides
) -> list[dict]:
    return [
        make_visit(
            department, str(stay), "<30" if i < readmissions else "NO", **overrides
        )
        for i in range(count)
    ]


def with_encounter_ids(rows: list[dict]) -> list[dict]:
    return [
        row | {"encounter_id": encounter_id} for encounter_id, row in enumerate(rows)
    ]


def to_raw_rows(rows: list[dict]) -> list[dict]:
    return [raw_row(encounter_id) | row for encounter_id, row in enumerate(rows)]


# Length of stay ranges from 2 to 6 days and readmission rate from 5% to 15%, so the scores are 100, 50, 0 and 62.5.
DEPARTMENTS = [
    *visits("Cardiology", 500, 25, stay=2),
    *visits("Nephrology", 600, 60, stay=4),
    *visits("Surgery", 900, 135, stay=6),
    *visits("InternalMedicine", 200, 20, stay=3),
    *visits("Emergency/Trauma", 199, 199, stay=14),
]


def test_head_to_head_uses_scores_computed_across_all_departments(answer):
    expected = [
        ("Cardiology", 500, 2.0, 5.0, 100.0, 1),
        ("InternalMedicine", 200, 3.0, 10.0, 62.5, 2),
        ("Nephrology", 600, 4.0, 10.0, 50.0, 3),
    ]
    assert_rows(answer("department_head_to_head", encounters=DEPARTMENTS), expected)


def test_excess_readmissions_over_benchmark_department(answer):
    expected = [
        ("Nephrology", 600, 10.0, 5.0, 30.0, 0.25),
        ("Surgery", 900, 15.0, 5.0, 90.0, 0.75),
    ]
    assert_rows(
        answer("excess_over_current_benchmark", encounters=DEPARTMENTS), expected
    )


def test_excess_bed_days(answer):
    expected = [
        ("Nephrology", 600, 4.0, 2.0, 1200.0, 0.25),
        ("Surgery", 900, 6.0, 2.0, 3600.0, 0.75),
    ]
    assert_rows(
        answer("excess_bed_days_by_department", encounters=DEPARTMENTS), expected
    )


def test_efficiency_band_means_are_weighted_by_volume(answer):
    expected = [
        ("High Efficiency", 1, 500, 25, 2.0, 5.0),
        ("Medium Efficiency", 2, 800, 80, 3.75, 10.0),
        ("Low Efficiency", 1, 900, 135, 6.0, 15.0),
        ("All", 4, 2200, 240, 9400 / 2200, 24000 / 2200),
    ]
    assert_rows(answer("efficiency_band_rollup", encounters=DEPARTMENTS), expected)


def test_readmission_rate_confidence_intervals(answer):
    rows = [*visits("None", 200), *visits("Some", 200, 20), *visits("Half", 200, 100)]
    expected = [
        ("None", 200, 0, 0.0, 1.8846, "below"),
        ("Some", 200, 20, 6.5670, 14.9407, "unclear"),
        ("Half", 200, 100, 43.1360, 56.8640, "above"),
    ]
    assert_rows(
        answer("department_rate_intervals", encounters=rows), expected, tolerance=1e-4
    )


def test_case_mix_adjustment_controls_for_age(answer):
    # In every department, the readmission rate is 20% for older patients and 4% for younger patients.
    older_visits = [*visits("Geriatrics", 150, 30), *visits("Sports", 50, 10)]
    younger_visits = [
        *visits("Geriatrics", 50, 2),
        *visits("Sports", 150, 6),
        *visits("?", 100, 4),
    ]
    raw_rows = to_raw_rows(
        [{"age": "old"}] * len(older_visits) + [{"age": None}] * len(younger_visits)
    )
    expected = [
        ("Geriatrics", 200, 32, 32.0, 1.0, 10.4),
        ("Sports", 200, 16, 16.0, 1.0, 10.4),
    ]
    result_df = answer(
        "case_mix_adjusted_readmissions",
        encounters=with_encounter_ids(older_visits + younger_visits),
        raw_encounters=raw_rows,
    )
    assert_rows(result_df, expected)


def test_hospital_metrics_are_compared_with_cohort_baselines(answer):
    rows = with_encounter_ids(
        [
            make_visit("A", "2", "<30"),
            make_visit("A", "4"),
            make_visit("A", "n/a"),
            make_visit("B", "9"),
            make_visit("A", "6"),
        ]
    )
    raw_rows = to_raw_rows(
        [{"upload_id": upload_id} for upload_id in (1, 1, 2, 2, 3)]
    ) + [raw_row(1, upload_id=2)]
    lookup_tables = {
        "upload_hospitals": [(1, 10), (2, 20), (2, 20)],
        "hospitals": [(10, " North ")],
    }
    expected = [
        (10, " North ", 1, 2.0, 4.0, 1, 0.25, 4.0, 80.0),
        (20, None, 3, 6.5, 6.5, 0, 0.5, 0.0, 0.0),
        (None, None, 1, 6.0, 4.0, 0, 0.25, 0.0, 0.0),
    ]
    assert_rows(
        answer(
            "readmission_by_hospital",
            encounters=rows,
            raw_encounters=raw_rows,
            **lookup_tables
        ),
        expected,
    )


def test_stay_quartiles_are_not_interpolated(answer):
    rows = [make_visit("A", stay) for stay in "-1 2 3 4 5 6 12 12.5 n/a".split()] + [
        make_visit("?", "7"),
        make_visit("B", None),
    ]
    expected = [
        ("A", 8, 43.5, 2.0, 4.0, 6.0, 12.5, 1),
        ("Unknown", 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
    ]
    assert_rows(answer("stay_distribution_by_department", encounters=rows), expected)


def test_schema_changes_report_moves_for_swaps_but_not_renames(answer):
    renamed = ["extra", "id", *SOURCE_COLUMNS[1:]]
    swapped = ["patient_nbr", "encounter_id", *SOURCE_COLUMNS[2:]]
    lines = [
        (upload_id, 1, ",".join(columns))
        for upload_id, columns in enumerate([SOURCE_COLUMNS, renamed, swapped])
    ]
    expected = [
        (1, "extra", "added", None, 1),
        (1, "id", "added", None, 2),
        (1, "encounter_id", "missing", 1, None),
        (2, "encounter_id", "moved", 1, 2),
        (2, "patient_nbr", "moved", 2, 1),
    ]
    assert_rows(answer("detect_schema_changes", upload_lines=lines), expected)


def test_type_inference_selects_widest_type(answer):
    files = [
        ["encounter_id,a,b,c,d", "1,2147483648,1,?,", "2,1,1.0,3,", "none,x,x,x,x"],
        ["a,encounter_id", "5,3"],
    ]
    lines = [
        (upload_id, number, text)
        for upload_id, texts in enumerate(files)
        for number, text in enumerate(texts, 1)
    ]
    expected = [
        ("encounter_id", 2, 3, 0, "int"),
        ("a", 2, 3, 0, "bigint"),
        ("b", 1, 2, 0, "double"),
        ("c", 1, 2, 1, "string"),
        ("d", 1, 0, 0, "string"),
    ]
    assert_rows(answer("infer_csv_column_types", upload_lines=lines), expected)


def test_reconciliation_ignores_exact_duplicates(answer):
    raw_rows = [
        raw_row(1),
        raw_row(1),
        raw_row(2),
        raw_row(3),
        raw_row(3, readmitted=None),
    ]
    cleaned_rows = [
        make_visit(encounter_id=encounter_id) for encounter_id in (1, 3, 4, 4, None)
    ]
    expected = [
        (2, "raw_only", 1, 0, 1, 0),
        (3, "different", 2, 1, 1, 0),
        (4, "cleaned_only", 0, 2, 0, 1),
    ]
    assert_rows(
        answer(
            "reconcile_raw_and_cleaned",
            encounters=cleaned_rows,
            raw_encounters=raw_rows,
        ),
        expected,
    )


def test_upload_completeness_statuses(answer):
    declared_counts = [(2, 1), (3, None), (4, 1), (4, 2), (5, 0), (6, 0)]
    notices = [
        (upload_id, LANDED_AT, row_count, "a.csv")
        for upload_id, row_count in declared_counts
    ] + [(6, datetime(2024, 1, 1), 9, "a.csv")]
    raw_rows = [raw_row(1, upload_id=upload_id) for upload_id in (1, 3, 4, 5)]
    result_df = answer(
        "upload_completeness_check",
        upload_notices=notices,
        raw_encounters=raw_rows,
        upload_lines=[(6, 1, "a")],
    )
    expected = [
        (1, 0, None, 1, "unannounced"),
        (2, 1, 1, 0, "not_arrived"),
        (3, 1, None, 1, "undeclared"),
        (4, 2, 2, 1, "short"),
        (5, 1, 0, 1, "surplus"),
        (6, 2, 0, 0, "complete"),
    ]
    assert_rows(result_df, expected)


def test_new_department_changes_existing_scores_between_versions(answer):
    may = datetime(2024, 5, 1)
    first_batch = [*visits("A", 200, 0, stay=2), *visits("B", 200, 20, stay=4)]
    second_batch = [
        *visits("A", 100, 0, stay=2, landed_at=may),
        *visits("C", 200, 40, stay=6, landed_at=may),
    ]
    july, april = date(2024, 7, 1), date(2024, 4, 1)
    expected = [
        (july, "A", april, False, 100, 0.0, 0.0, 100.0, 100.0, False),
        (july, "B", april, False, 0, 10.0, 10.0, 0.0, 50.0, True),
        (july, "C", april, True, None, None, 20.0, None, 0.0, False),
    ]
    assert_rows(
        answer(
            "curated_version_changes",
            raw_encounters=to_raw_rows(first_batch + second_batch),
        ),
        expected,
    )


def test_name_variants_map_to_most_frequent_spelling(answer):
    rows = [
        *visits("InternalMedicine", 3),
        *visits("internal medicine", 2),
        *visits(" InternalMedicine", 1),
        make_visit(),
    ]
    expected = [("internal medicine", 2, "InternalMedicine", 4)]
    assert_rows(answer("department_name_variants", encounters=rows), expected)


def test_monthly_signals_require_minimum_sample_size(answer):
    # The baseline rate is 100 readmissions in 1,000 visits.
    monthly_counts = {1: (100, 22), 2: (400, 16), 3: (499, 61), 4: (1, 1)}
    rows = [
        row
        for month, counts in monthly_counts.items()
        for row in visits("A", *counts, discharged_at=datetime(2024, month, 9))
    ]
    result_df = answer("monthly_readmission_signals", raw_encounters=to_raw_rows(rows))
    expected = [
        (100, 4.0, "high"),
        (400, -4.0, "low"),
        (499, 11.1 / math.sqrt(44.91), "stable"),
        (1, 3.0, "too_few"),
    ]
    assert_rows(result_df.select("total_visits", "z_score", "signal"), expected)


def test_occupancy_includes_stays_over_a_year_and_counts_undated_stays(answer):
    discharged_at = datetime(2024, 12, 31)
    rows = [
        make_visit("A", stay, discharged_at=discharged_at)
        for stay in ("365", "366", "0", "n/a", "-3", "9" * 12)
    ] + [make_visit("B")]
    expected = [("A", 2, 731, 2, date(2024, 1, 1), 3), ("B", 0, 0, 0, None, 1)]
    assert_rows(
        answer("peak_occupancy_by_department", raw_encounters=to_raw_rows(rows)),
        expected,
    )


def test_upload_delay_uses_earliest_landed_at(answer):
    arrivals = [(1, 1, 8), (1, 6, 1), (2, 1, 9), (3, 1, 31), (4, 2, 10)]
    discharged_at = datetime(2024, 1, 1)
    raw_rows = [
        raw_row(
            encounter_id,
            discharged_at=discharged_at,
            landed_at=datetime(2024, *month_day),
        )
        for encounter_id, *month_day in arrivals
    ]
    assert_rows(
        answer("upload_delay_by_month", raw_encounters=raw_rows),
        [(date(2024, 1, 1), 4, 0.25, 0.5, 0.75, 40)],
    )


def test_diagnosis_codes_are_zero_padded_before_grouping(answer):
    counts_by_code = {
        "038.9": (20, 4),
        "38.9": (20, 6),
        "v8": (15, 0),
        "V08.1": (15, 3),
        "250": (29, 0),
        "?": (1, 1),
    }
    rows = [
        row
        for code, counts in counts_by_code.items()
        for row in visits("A", *counts, diag_1=code)
    ]
    expected = [("038", 40, 10, 25.0), ("V08", 30, 3, 10.0), ("Other", 30, 1, 3.3)]
    assert_rows(
        answer("readmission_by_diagnosis", raw_encounters=to_raw_rows(rows)), expected
    )


def test_outcome_audit_derives_outcome_only_when_dates_are_conclusive(answer):
    stays = [
        (1, (3, 1), "2", "<30"),
        (1, (3, 10), "n/a", "NO"),
        (2, (1, 10), "2", "<30"),
        (2, (1, 25), "5", ">30"),
        (2, (6, 1), "1", "NO"),
    ]
    rows = [
        make_visit(
            "A",
            stay,
            outcome,
            patient_nbr=patient_nbr,
            discharged_at=datetime(2024, *month_day),
        )
        for patient_nbr, month_day, stay, outcome in stays
    ]
    expected = [
        ("<30", "undated", 1, None),
        ("NO", "NO", 1, None),
        ("<30", "<30", 1, 10.0),
        (">30", ">30", 1, 127.0),
        ("NO", "too_recent", 1, None),
    ]
    assert_rows(
        answer("readmission_outcome_audit", raw_encounters=to_raw_rows(rows)), expected
    )


def test_dose_change_counts_only_for_combinations_containing_the_medication(answer):
    rows = [
        *visits("A", 60, 30, metformin="Steady", insulin=" Up", acarbose="Down"),
        *visits("A", 40, 4, metformin="Steady", insulin="Steady", acarbose="steady"),
    ]
    expected = [
        ("insulin", 100, 60, 34.0, 50.0, 10.0),
        ("metformin", 100, 0, 34.0, None, 34.0),
        ("insulin+metformin", 100, 60, 34.0, 50.0, 10.0),
    ]
    assert_rows(
        answer("medicine_combination_risks", raw_encounters=to_raw_rows(rows)), expected
    )
