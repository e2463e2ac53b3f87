"""Tests that the physical plans of the core queries retain the optimizations they need to scale."""

import re

import pytest

from tests.support import physical_plan
from wardsight.plans.index import discover_queries

DEPARTMENT_COLUMNS = {"medical_specialty", "time_in_hospital", "readmitted"}
COHORT_COLUMNS = {"encounter_id", "readmitted", "age", "insulin", "landed_at"}


@pytest.fixture
def plan_of(spark, awkward_data):
    return lambda query_name: physical_plan(
        discover_queries()[query_name].run(spark, awkward_data)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("readmission_by_department", DEPARTMENT_COLUMNS),
        ("patient_volume_by_admission_type", {"admission_type_id"}),
        ("readmission_risk_profile", COHORT_COLUMNS),
        ("enrich_encounters", COHORT_COLUMNS),
        ("encounters_per_patient", {"patient_nbr", "encounter_id", "readmitted"}),
    ],
)
def test_plan_prunes_columns_and_runs_entirely_in_jvm(plan_of, name, columns):
    plan = plan_of(name)
    assert (
        set(
            re.findall(
                r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan))
            )
        )
        == columns
    )
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop|Window", plan)


def test_both_layers_are_partially_aggregated_by_id_and_shuffled_once(plan_of):
    plan = plan_of("readmission_risk_profile")
    assert plan.count("hashpartitioning(encounter_id") == 2
    assert "partial_max(struct(landed_at" in plan
    assert "Broadcast" not in plan


def test_report_filters_are_pushed_down_to_table_scan(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", plan_of("total_excess_readmissions")
    )[1]
    assert (
        "GreaterThanOrEqual(total_visits,500)" in pushed_filters
        and "GreaterThan(readmit_30_day_rate_pct,7.9)" in pushed_filters
    )


def test_top_n_limits_are_applied_per_partition_before_merging(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_insulin_risk_cohorts")
    assert "row_number(), 5, Partial" in plan_of("profile_top_values")
