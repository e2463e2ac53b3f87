"""Tests that join and ordering operators match their naive equivalents and keep partitions balanced under key skew."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, physical_plan
from wardsight.operators import joins
from wardsight.operators.ordering import (
    Sequences,
    with_global_row_number,
    with_running_total,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SKEWED_KEYS = [1] * 60 + [2] * 50 + [None] * 40 + list(range(3, 30))
LOOKUP_VALUES = {key: f"partner {key}" for key in range(1, 40, 2)}


@pytest.fixture(params=["broadcast", "shuffle"])
def any_table_size(request):
    if request.param == "shuffle":
        request.getfixturevalue("large_table_paths")


@pytest.fixture
def rows(spark):
    return make_df(spark, list(enumerate(SKEWED_KEYS)), "line long, key long")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(90_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("any_table_size")
def test_lookup_join_returns_each_input_row_once(spark, rows):
    lookup = joins.LookupTable(
        make_df(spark, LOOKUP_VALUES.items(), "key long, name string"), "key"
    )
    assert_rows(
        lookup.join(rows),
        [(key, line, LOOKUP_VALUES.get(key)) for line, key in enumerate(SKEWED_KEYS)],
    )


@pytest.mark.usefixtures("any_table_size")
def test_key_set_separates_matched_and_unmatched_rows(spark, rows):
    key_set = joins.KeySet(
        make_df(spark, [(key,) for key in [*LOOKUP_VALUES, 1, None]], "key long"), "key"
    )
    assert_rows(
        key_set.keep(rows),
        [row for row in enumerate(SKEWED_KEYS) if row[1] in LOOKUP_VALUES],
    )
    assert_rows(
        key_set.remove(rows),
        [row for row in enumerate(SKEWED_KEYS) if row[1] not in LOOKUP_VALUES],
    )
    assert_rows(
        key_set.flag(rows, "found"),
        [(*row, row[1] in LOOKUP_VALUES) for row in enumerate(SKEWED_KEYS)],
    )


@pytest.mark.usefixtures("large_table_paths")
def test_hot_keys_over_the_limit_are_joined_as_regular_keys(spark, rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    assert joins.find_hot_keys(rows, "key") == [1]
    joined_df = joins.lookup_join(
        rows,
        make_df(spark, [(1, "a"), (2, "b")], "key long, name string"),
        "key",
        "inner",
    )
    assert Counter(row.name for row in joined_df.collect()) == {"a": 60, "b": 50}


def test_hot_key_does_not_cause_partition_skew(spark, skewed):
    lookup_df = (
        spark.range(90_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("partners"))
    )
    assert largest_partition_share(skewed.join(lookup_df.hint("merge"), "key")) > 1 / 3
    assert (
        largest_partition_share(joins.lookup_join(skewed, lookup_df, "key", "inner"))
        < 1 / 8
    )


@pytest.mark.usefixtures("large_table_paths")
@pytest.mark.parametrize("key_type", ["long", "string"])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_null_keys_stay_unmatched_when_salt_collides_with_real_key(
    spark, how, key_type
):
    key_cast = {"key": F.col("key").cast(key_type)}
    df = make_df(
        spark, list(enumerate([None] * 40 + list(range(20)))), "line long, key long"
    ).withColumns(key_cast)
    lookup_df = make_df(
        spark,
        [(key, f"partner {key}") for key in [None, *range(10)]],
        "key long, name string",
    )
    joined_df = joins.lookup_join(df, lookup_df.withColumns(key_cast), "key", how)
    expected_df = df.join(lookup_df.withColumns(key_cast), "key", how)
    assert joined_df.dtypes == expected_df.dtypes and "Union" not in physical_plan(
        joined_df
    )
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_null_keys_avoid_skew_without_extra_scan_or_shuffle(spark, skewed):
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    lookup_df = (
        spark.range(90_000)
        .groupBy((F.col("id") % 50_000).alias("key"))
        .agg(F.count("*").alias("partners"))
    )
    joined_df = joins.lookup_join(df, lookup_df, "key")
    assert (
        "Union" not in physical_plan(joined_df)
        and physical_plan(joined_df).count("hashpartitioning(") == 2
    )
    # Reference a right-side column so the optimizer doesn't eliminate the left join.
    lookup_predicate = F.coalesce("partners", "id") >= 0
    assert (
        largest_partition_share(
            df.join(lookup_df.hint("merge"), "key", "left").filter(lookup_predicate)
        )
        > 1 / 3
    )
    assert largest_partition_share(joined_df.filter(lookup_predicate)) < 0.3


def test_broadcast_threshold_uses_bytes_not_row_count(spark, rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    for text, strategy in [
        ("short", "BroadcastHashJoin"),
        ("long" * 300, "SortMergeJoin"),
    ]:
        lookup_df = joins.broadcast_if_small(
            make_df(spark, [(1, text)], "key long, note string")
        )
        assert strategy in physical_plan(rows.join(lookup_df, "key"))


@pytest.mark.parametrize(("limit", "expected"), [(3, [4, 7]), (2, [4, 5, 6, 7])])
def test_prefilter_retains_all_matching_keys(spark, rows, monkeypatch, limit, expected):
    monkeypatch.setattr(joins, "MAX_FILTER_KEYS", limit)
    batch_df = make_df(spark, [(7,), (4,), (4,), (None,)], "key long")
    assert (
        sorted(
            row.key
            for row in joins.prefilter_by_batch_keys(rows, batch_df, "key").collect()
        )
        == expected
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    ranked_df = with_global_row_number(spark.range(1000, numPartitions=5), F.desc("id"))
    assert largest_partition_share(ranked_df) < 1 / 4
    assert ranked_df.collect() == [
        (1000 - row_number, row_number) for row_number in range(1, 1001)
    ]


def test_running_totals_accumulate_across_partitions(spark):
    weights_by_group = {"large": [step % 7 for step in range(300)], "small": [5, 1]}
    input_rows = [
        (group, step, weight)
        for group, weights in weights_by_group.items()
        for step, weight in enumerate(weights)
    ]
    totals_df = with_running_total(
        make_df(spark, input_rows, "group string, step int, weight long"),
        "group",
        "step",
        "weight",
    )
    expected = [
        (group, step, running_total, sum(weights))
        for group, weights in weights_by_group.items()
        for step, running_total in enumerate(accumulate(weights))
    ]
    assert_rows(totals_df.drop("weight"), expected)


def test_with_next_crosses_range_buckets_including_empty_ones(spark):
    steps_by_key = {
        1: sorted(random.Random(0).sample(range(1000), 200)),
        2: [5, 990],
        3: [1, 500, 999],
    }
    input_rows = [
        (key, step, str(step)) for key in steps_by_key for step in steps_by_key[key]
    ]
    df = make_df(spark, input_rows, "key int, at long, name string")
    sequences = Sequences("key", "at", hot=[1, 2], cuts=[100, 300, 301, 800])
    expected = [
        (key, step, str(step), next_name)
        for key, steps in steps_by_key.items()
        for step, next_name in zip(steps, [*map(str, steps[1:]), None])
    ]
    assert_rows(sequences.with_next(df, "name", "next_name"), expected)


def test_long_sequence_does_not_cause_partition_skew(skewed):
    result_df = Sequences.balanced_for(skewed, "key", "id").with_next(
        skewed.withColumn("v", F.lit(1)), "v", "next"
    )
    assert largest_partition_share(result_df.filter(F.col("next").isNotNull())) < 1 / 2
