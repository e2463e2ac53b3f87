"""Test that merging corrections yields the same table regardless of order, batching or interruptions."""

import pytest

from tests.support import assert_rows, correction, make_df, make_visit
from wardsight import schemas
from wardsight.jobs.corrections import CorrectedEncounters, IncrementalDepartments
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.operators.departments import department_scorecard
from wardsight.settings import KpiSettings
from wardsight.sources.keyed_table import KeyedTable
from wardsight.sources.versioned_table import VersionedTable

NO_MINIMUM_SETTINGS = KpiSettings(min_department_visits=1)

VISITS = [
    make_visit("A", encounter_id=1),
    make_visit("B", encounter_id=1),
    make_visit("B", encounter_id=2),
    make_visit("C", "9", "<30"),
]
EARLIER_CORRECTIONS = [
    correction(10, 1, day=1, department="Lost"),
    correction(11, 2, day=1),
    correction(12, 3, 1, withdrawn=True),
]
LATER_CORRECTIONS = [
    correction(2, 1, day=2, department="Tied"),
    correction(3, 1, day=2, department="C", stay=None),
    correction(4, 2, day=2, withdrawn=True),
    correction(5, 3, day=2, department="New"),
]
CORRECTED_ROWS = [
    (1, "C", None, "1", "NO", 3),
    (3, "New", "3", "1", "NO", 5),
    (None, "C", "9", "1", "<30", None),
]


def counts(inserted=0, updated=0, withdrawn=0, already_absent=0):
    return {
        "inserted": inserted,
        "updated": updated,
        "withdrawn": withdrawn,
        "already_absent": already_absent,
    }


@pytest.mark.parametrize(
    ("batches", "reported"),
    [
        (
            [EARLIER_CORRECTIONS + LATER_CORRECTIONS + LATER_CORRECTIONS],
            [counts(1, 1, 1)],
        ),
        (
            [EARLIER_CORRECTIONS, LATER_CORRECTIONS],
            [counts(updated=2, already_absent=1), counts(1, 1, 1)],
        ),
        (
            [LATER_CORRECTIONS, EARLIER_CORRECTIONS, LATER_CORRECTIONS],
            [counts(1, 1, 1), counts(), counts()],
        ),
    ],
    ids=["at once", "in order", "overtaken and repeated"],
)
def test_merge_keeps_latest_correction(spark, tmp_path, batches, reported):
    table = CorrectedEncounters(spark, str(tmp_path))
    table.load(make_df(spark, VISITS, schemas.CLEANED))
    pre_merge_df = table.read()
    assert [
        table.merge(make_df(spark, batch, schemas.CORRECTIONS)) for batch in batches
    ] == reported
    assert_rows(table.read(), CORRECTED_ROWS)
    assert pre_merge_df.count() == len(VISITS)


@pytest.mark.parametrize(
    ("owner", "step"), [(KeyedTable, "upsert"), (VersionedTable, "publish")]
)
def test_department_table_recovers_from_mid_batch_failure(
    spark, tmp_path, monkeypatch, owner, step
):
    def simulate_failure(*args, **kwargs):
        raise InterruptedError

    batch_df = make_df(spark, LATER_CORRECTIONS, schemas.CORRECTIONS)
    job = IncrementalDepartments(spark, str(tmp_path), NO_MINIMUM_SETTINGS)
    job.load(make_df(spark, VISITS, schemas.CLEANED))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, simulate_failure)
        job.refresh(batch_df)

    restarted_job = IncrementalDepartments(spark, str(tmp_path), NO_MINIMUM_SETTINGS)
    restarted_job.refresh(batch_df)
    assert len(restarted_job.departments.versions()) == 2
    assert_rows(restarted_job.encounters.read(), CORRECTED_ROWS)
    assert_rows(
        restarted_job.departments.read(),
        department_scorecard(
            aggregate_visit_counts(restarted_job.encounters.read()), NO_MINIMUM_SETTINGS
        ),
    )
