"""Tests for KPIs and reports, covering worked examples, threshold boundaries and undefined scores."""

import pytest

from tests.support import assert_rows, make_df, raw_row, make_visit
from wardsight import schemas
from wardsight.operators import admissions, cohorts, departments, reports
from wardsight.operators.cleaning import aggregate_visit_counts, cast_to_declared_types
from wardsight.settings import KpiSettings

METRICS_SCHEMA = "medical_specialty string, total_visits long, avg_los_days double, readmit_30_day_rate_pct double"
SCORECARD_SCHEMA = (
    f"{METRICS_SCHEMA}, efficiency_score double, readmit_30_day_count long"
)


def collect_scorecard(spark, visits, **settings):
    counts_df = aggregate_visit_counts(make_df(spark, visits, schemas.CLEANED))
    scorecard_df = departments.department_scorecard(counts_df, KpiSettings(**settings))
    return {row.medical_specialty: row for row in scorecard_df.collect()}


def test_efficiency_scores_match_worked_example(spark):
    # Values are (visits, mean length of stay, 30-day rate, score). The two small departments set the upper bounds.
    expected = {
        "ObstetricsandGynecology": (671, 3.1, 4.8, 100.0),
        "Cardiology": (5352, 3.53, 7.9, 85.6),
        "InternalMedicine": (14635, 4.58, 11.2, 65.1),
        "Family/GeneralPractice": (7440, 4.36, 11.9, 64.6),
        "Nephrology": (1613, 5.02, 15.4, 46.8),
        "LongestStay": (200, 8.85, 4.8, 50.0),
        "HighestRate": (200, 3.1, 19.3, 50.0),
    }
    scored_df = departments.with_efficiency_score(
        make_df(
            spark, [(name, *row[:3]) for name, row in expected.items()], METRICS_SCHEMA
        )
    )
    assert {row[0]: row[1:] for row in scored_df.collect()} == expected
    assert (
        reports.find_least_efficient(scored_df).first().medical_specialty
        == "Nephrology"
    )


def test_excess_readmissions_match_worked_example(spark):
    # Values are (visits, 30-day rate, excess readmissions).
    expected = {
        "InternalMedicine": (14635, 11.2, 483),
        "Family/GeneralPractice": (7440, 11.9, 298),
        "Emergency/Trauma": (7565, 11.2, 250),
        "Nephrology": (1613, 15.4, 121),
        "Surgery-General": (3099, 11.0, 96),
    }
    excluded = {"Cardiology": (5352, 7.9, 0), "TooSmall": (499, 20.0, 0)}
    rows = [
        (name, visits, 4.0, rate, 50.0, 0)
        for name, (visits, rate, _) in (excluded | expected).items()
    ]
    scorecard_df = make_df(spark, rows, SCORECARD_SCHEMA)
    ranking = (
        reports.rank_by_excess_readmissions(scorecard_df)
        .select("place", "medical_specialty", "excess_readmissions")
        .collect()
    )
    assert ranking == [
        (rank, name, expected[name][2]) for rank, name in enumerate(expected, 1)
    ]
    assert reports.sum_excess_readmissions(scorecard_df).collect() == [(1248.0, 5)]


def test_scorecard_excludes_low_volume_and_unknown_departments(spark):
    visits = (
        [make_visit("Enough")] * 150
        + [make_visit(" Enough ")] * 50
        + [make_visit("TooFew")] * 199
        + [make_visit("?")] * 300
    )
    assert collect_scorecard(spark, visits).keys() == {"Enough"}


def test_rounding_ties_use_decimal_representation(spark):
    visits = (
        [make_visit(stay="1", outcome="<30")] * 23
        + [make_visit(stay="1")] * 55
        + [make_visit(stay="2")] * 2
    )
    row = collect_scorecard(spark, visits, min_department_visits=1)["Cardiology"]
    assert (row.avg_los_days, row.readmit_30_day_rate_pct) == (1.03, 28.7)


@pytest.mark.parametrize(
    ("visits", "scores"),
    [
        ([make_visit("A")], [None]),
        ([make_visit("A", "3", "<30"), make_visit("B", "3", "NO")], [None, None]),
        (
            [
                make_visit("A", "2", "NO"),
                make_visit("B", "4", "<30"),
                make_visit("C", "n/a"),
            ],
            [100.0, 0.0, None],
        ),
    ],
    ids=["one department", "equal stays", "no readable stay"],
)
def test_undefined_efficiency_score_is_null(spark, visits, scores):
    scorecard = collect_scorecard(spark, visits, min_department_visits=1)
    assert [scorecard[name].efficiency_score for name in sorted(scorecard)] == scores


def test_stay_weight_balances_length_of_stay_against_readmission_rate(spark):
    visits = [make_visit("Quick", "2", "<30"), make_visit("Thorough", "4", "NO")]
    scorecard = collect_scorecard(
        spark, visits, min_department_visits=1, stay_weight=0.75
    )
    assert (
        scorecard["Quick"].efficiency_score,
        scorecard["Thorough"].efficiency_score,
    ) == (75.0, 25.0)
    with pytest.raises(ValueError, match="stay_weight"):
        KpiSettings(stay_weight=75)


def test_efficiency_bands_include_lower_bound_and_ties_break_by_name(spark):
    scores = {"f": None, "e": 49.9, "d": 50.0, "c": 79.9, "b": 80.0, "a": 80.0}
    scorecard_df = make_df(
        spark,
        [(name, 500, 1.0, 1.0, score, 0) for name, score in scores.items()],
        SCORECARD_SCHEMA,
    )
    actual = [
        (row.place, row[0], row.efficiency_band[0])
        for row in reports.rank_by_efficiency(scorecard_df).collect()
    ]
    assert actual == list(zip(range(1, 7), "abcdef", "HHMMLL"))


def test_rare_labels_are_bucketed_as_other_but_frequent_null_label_is_kept(spark):
    volumes = [("Urgent", 500), ("Newborn", 499), ("Other", 700), (None, 500)]
    bucketed_df = admissions.build_bucketed_volume(
        make_df(spark, volumes, "admission_type string, total_visits long")
    )
    assert_rows(bucketed_df, [("Urgent", 500), ("Other", 1199), (None, 500)])


def test_small_cohorts_are_excluded_from_risk_profile_but_included_in_age_rates(spark):
    raw_rows = [raw_row(1, age="[0-10) ", insulin="Up")] * 3 + [
        raw_row(2, age="[0-10)")
    ]
    visits = [make_visit(encounter_id=1, outcome="<30")] * 30 + [
        make_visit(encounter_id=2)
    ] * 29
    counts_df = cohorts.aggregate_cohort_counts(
        make_df(spark, visits, schemas.CLEANED), make_df(spark, raw_rows, schemas.RAW)
    )
    assert_rows(
        cohorts.build_risk_profile(counts_df),
        [("[0-10)", "Up", 30, 30, 30, 100.0, 100.0)],
    )
    assert_rows(
        cohorts.compute_readmission_rate_by(counts_df, "age"),
        [("[0-10)", 59, 30, 50.8)],
    )


def test_highest_risk_cohorts_respect_limit_when_tied_at_cutoff(spark):
    tied_rows = [
        (age, insulin, 100, 20.0)
        for age in (None, "b", "a")
        for insulin in ("Up", "Down")
    ]
    ineligible_rows = [("c", "Up", 99, 90.0), ("c", "up", 100, 90.0)]
    schema = "age string, insulin string, total_patients long, readmit_30_day_rate_pct double"
    top_df = reports.get_highest_risk_cohorts(
        make_df(spark, tied_rows + ineligible_rows, schema), count=3
    )
    assert top_df.select("place", "age", "insulin").collect() == [
        (1, "a", "Down"),
        (2, "a", "Up"),
        (3, "b", "Down"),
    ]


def test_mismatched_column_types_are_cast_to_declared_types(spark):
    source_df = make_df(
        spark,
        [("7", 3, 1.0), ("?", None, 2.0)],
        "encounter_id string, time_in_hospital int, extra double",
    )
    cast_df = cast_to_declared_types(source_df)
    assert cast_df.dtypes == [
        ("encounter_id", "bigint"),
        ("time_in_hospital", "string"),
        ("extra", "double"),
    ]
    assert cast_df.collect() == [(7, "3", 1.0), (None, None, 2.0)]
