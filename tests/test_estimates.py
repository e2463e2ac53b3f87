"""Test approximate statistics against their error bounds and exact statistics against pure Python references."""

import statistics
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, query_duckdb, make_visit
from wardsight import schemas
from wardsight.operators import profiling, sketches, stays
from wardsight.operators.cleaning import aggregate_visit_counts
from wardsight.plans import analyses, profiles
from wardsight.plans import sql_parts as sql


def raw_values(data_dir, expression):
    return [
        value
        for (value,) in query_duckdb(
            data_dir, f"SELECT {expression} FROM raw_encounters"
        )[1]
    ]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_column_cardinality_within_tolerance(spark, any_data):
    query = sql.union_all(
        f"SELECT '{name}', count({name}), count(DISTINCT {name}) FROM raw_encounters"
        for name in schemas.SOURCE.names
    )
    expected = {
        name: (non_null, approx_count(distinct))
        for name, non_null, distinct in query_duckdb(any_data, query)[1]
    }
    assert {
        row[0]: row[1:]
        for row in profiles.approx_column_cardinality(spark, any_data).collect()
    } == expected


def test_approx_patients_by_department_within_tolerance(spark, any_data):
    query = f"""
        SELECT department, count(*), count(DISTINCT patient_nbr)
        FROM {sql.visits("raw_encounters")} GROUP BY ROLLUP (department)
    """
    expected = {
        name: (visits, approx_count(patients))
        for name, visits, patients in query_duckdb(any_data, query)[1]
    }
    assert {
        row[0]: row[1:]
        for row in profiles.approx_patients_by_department(spark, any_data).collect()
    } == expected


def test_approx_percentiles_within_tolerance(spark, any_data):
    estimates = sorted(profiles.approx_numeric_percentiles(spark, any_data).collect())
    for name in ("time_in_hospital", *schemas.COUNT_COLUMNS):
        values = raw_values(any_data, sql.parse_number(f"CAST({name} AS VARCHAR)"))
        numbers = np.array([value for value in values if value is not None])
        column_estimates = [row for row in estimates if row.column_name == name]
        assert [row.percentile_rank for row in column_estimates] == [
            1,
            25,
            50,
            75,
            95,
            99,
        ]
        assert [row.approx_value for row in column_estimates] == sorted(
            row.approx_value for row in column_estimates
        )
        for _, rank, count, value in column_estimates:
            assert count == len(numbers) and value in numbers
            assert (numbers < value).sum() <= (rank / 100 + 0.005) * count + 1
            assert (numbers <= value).sum() >= (rank / 100 - 0.005) * count - 1


def test_approx_frequent_values_within_tolerance(spark, any_data):
    estimates = profiles.approx_frequent_values(spark, any_data).collect()
    for name in profiles.HIGH_CARDINALITY_COLUMNS:
        exact_counts = Counter(raw_values(any_data, f"CAST({name} AS VARCHAR)"))
        error_bound = 0.005 * exact_counts.total()
        estimated_counts = {
            row.value_text: row.approx_count
            for row in estimates
            if row.column_name == name
        }
        assert estimated_counts.keys() >= {
            value for value, count in exact_counts.items() if count >= 2 * error_bound
        } - {None}
        assert all(
            exact_counts[value] >= error_bound >= abs(exact_counts[value] - count)
            for value, count in estimated_counts.items()
        )
        assert None not in estimated_counts


def test_finds_frequent_value_confined_to_one_partition(spark):
    df = spark.range(200_000, numPartitions=20).selectExpr(
        "if(id < 2000, 0, id) AS value"
    )
    (row,) = sketches.find_frequent_values(df, min_share=0.01).collect()
    assert (row.value, row.approx_count) == (0, pytest.approx(2000, abs=500))


def test_correlations_are_numerically_stable_for_large_values(spark):
    points = [(2**31 - 1 - i % 7, -(2**31) + i % 5 + i % 7) for i in range(500)]
    df = make_df(spark, [*points, (None, -(2**31))], "x int, y int")
    correlations_df = profiling.compute_correlations(
        df, {"x": F.col("x"), "y": F.col("y")}
    )
    assert_rows(
        correlations_df, [("x", "y", 500, statistics.correlation(*zip(*points)))]
    )


def reference_trimmed_stats(all_stays):
    inliers, iterations = [Fraction(stay) for stay in all_stays], 0
    while inliers:
        mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
        outliers = {
            stay
            for stay in set(inliers)
            if stay > mean and (stay - mean) ** 2 > 9 * variance
        }
        if not outliers:
            return (
                iterations,
                len(inliers),
                len(all_stays) - len(inliers),
                float(mean),
                float(max(inliers)),
            )
        inliers, iterations = [
            stay for stay in inliers if stay not in outliers
        ], iterations + 1
    return 0, 0, 0, None, None


def test_trimmed_stays_match_reference(spark, any_data):
    query = f"""
        SELECT department, list(stay) FILTER (stay IS NOT NULL) FROM {sql.visits()}
        WHERE department <> 'Unknown' GROUP BY department HAVING count(*) >= 200
    """
    expected = [
        (name, *reference_trimmed_stats(stay_lengths))
        for name, stay_lengths in query_duckdb(any_data, query)[1]
    ]
    assert_rows(analyses.trimmed_stay_by_department(spark, any_data), expected)


def test_outlier_trimming_edge_cases(spark):
    cases = {
        "exactly on the limit": [0] * 9 + [10],
        "one outlier hides the next": [1] * 30 + [10**power for power in range(1, 6)],
        "constant": [0.1] * 30,
        "low outlier": [5] * 30 + [-1000],
        "no stay": [],
    }
    visits = [
        make_visit(name, stay)
        for name, stay_lengths in cases.items()
        for stay in [*map(str, stay_lengths), None]
    ]
    trimmed_df = stays.compute_trimmed_mean_stays(
        aggregate_visit_counts(make_df(spark, visits, schemas.CLEANED)), min_visits=1
    )
    assert_rows(
        trimmed_df,
        [
            (name, *reference_trimmed_stats(stay_lengths))
            for name, stay_lengths in cases.items()
        ],
    )
