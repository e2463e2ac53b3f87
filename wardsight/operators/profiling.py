"""Exact data profiling and profile-based column selection."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wardsight.functions.literals import struct_array, string_array
from wardsight.functions.measures import total, weighted_mean
from wardsight.functions.values import (
    is_blank,
    is_missing,
    is_string_column,
    parse_double,
    record_digest,
)
from wardsight.operators.joins import KeySet
from wardsight.schemas import (
    CLEANED_COLUMNS,
    CODE_COLUMNS,
    COUNT_COLUMNS,
    SOURCE_COLUMNS,
)
from wardsight.settings import PLACEHOLDER
from wardsight.sources.tables import bounded_tasks, create_local_dataframe
from wardsight.sources.workspace import materialize

NUMERIC_COLUMNS = ("time_in_hospital", *CODE_COLUMNS, *COUNT_COLUMNS)


def count_values(rows: DataFrame, columns: Sequence[str], *keys: str) -> DataFrame:
    """Compute ``value_count`` by ``column_name``, ``value_text`` and any ``keys`` in one pass, including nulls."""
    # Integers are more compact than strings, so if all columns are integral, cast to string only after the shuffle.
    integer_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }
    common_type = "BIGINT" if integer_columns.issuperset(columns) else "STRING"
    values = ", ".join(f"CAST(`{name}` AS {common_type})" for name in columns)
    return (
        rows.selectExpr(*keys, f"posexplode(array({values})) AS (position, _value)")
        .groupBy(*keys, "position", "_value")
        .agg(F.count("*").alias("value_count"))
        .withColumn("value_text", F.col("_value").cast("string"))
        .select(
            *keys,
            F.get(string_array(columns), "position").alias("column_name"),
            "value_text",
            "value_count",
        )
    )


def _count_values_with_empty_columns(
    rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return :func:`count_values` plus a zero-count row per column, so an empty table's columns are still profiled."""
    counts = count_values(rows, columns)
    zero_counts = ({"column_name": name, "value_count": 0} for name in columns)
    return counts.unionByName(
        create_local_dataframe(rows.sparkSession, zero_counts, counts.schema)
    )


def column_profile(
    rows: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Compute each column's null, placeholder and blank counts, combined missing rate and distinct count."""
    value = F.col("value_text")
    missing_count = (
        F.col("null_count") + F.col("placeholder_count") + F.col("blank_count")
    )
    profile = (
        _count_values_with_empty_columns(rows, columns)
        .groupBy("column_name")
        .agg(
            total("value_count").alias("total_rows"),
            total("value_count", value.isNull()).alias("null_count"),
            total("value_count", value == PLACEHOLDER).alias("placeholder_count"),
            total("value_count", is_blank(value)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
        )
        .withColumn("missing_share", F.try_divide(missing_count, "total_rows"))
    )
    with bounded_tasks(rows):
        return materialize(profile)


def missing_columns(rows: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> Column:
    """Return the comma-separated names of each row's null, placeholder and blank columns.

    Storing this short string lets :func:`missing_shares` profile columns after they have been dropped.
    """
    checks = {
        name: (
            is_missing(F.col(name)) if is_string_column(rows, name) else F.isnull(name)
        )
        for name in columns
    }
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    ).alias("missing_columns")


def missing_shares(
    rows: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Compute each column's missing row count and missing rate from the output of :func:`missing_columns`."""
    pattern_counts = rows.groupBy("missing_columns").count()
    zero_count_row = create_local_dataframe(
        rows.sparkSession, [{"count": 0}], pattern_counts.schema
    )
    missing_count = total("count", F.find_in_set("column_name", "missing_columns") > 0)
    return (
        pattern_counts.unionByName(zero_count_row)
        .withColumn("column_name", F.explode(string_array(columns)))
        .groupBy("column_name")
        .agg(
            missing_count.alias("missing_rows"),
            F.try_divide(missing_count, F.sum("count")).alias("missing_share"),
        )
    )


def decide_columns_to_keep(
    profile: DataFrame,
    required_columns: Sequence[str] = CLEANED_COLUMNS,
    missing_threshold: float = 0.4,
    max_distinct: int = 100,
) -> DataFrame:
    """Decide which columns to keep based on a :func:`column_profile`. Required columns are always kept."""
    decision = (
        F.when(F.col("column_name").isin(list(required_columns)), "required")
        .when(F.col("missing_share") >= missing_threshold, "mostly_missing")
        .when(F.col("distinct_count") > max_distinct, "high_cardinality")
        .when(F.col("distinct_count") <= 1, "constant")
        .otherwise("optional")
    )
    decisions = profile.select(
        "column_name", "missing_share", "distinct_count", decision.alias("decision")
    )
    return decisions.withColumn("kept", F.col("decision").isin("required", "optional"))


def top_values(
    rows: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS, count: int = 5
) -> DataFrame:
    """Return the most frequent non-null values of each column, breaking ties lexicographically.

    Values are counted in tasks of bounded size, and only each partition's top values reach the final ranking, so no
    single task has to process all of a column's values.
    """

    def select_top_n(counts: DataFrame, *keys: str) -> DataFrame:
        frequency_window = Window.partitionBy("column_name", *keys).orderBy(
            F.desc("value_count"), "value_text"
        )
        rank = F.row_number().over(frequency_window).alias("place")
        return counts.select("column_name", rank, "value_text", "value_count").filter(
            F.col("place") <= count
        )

    with bounded_tasks(rows) as row_count:
        non_null_counts = count_values(rows, columns).filter(
            F.col("value_text").isNotNull()
        )
        local_top_n = materialize(
            select_top_n(
                non_null_counts.withColumn("task", F.spark_partition_id()), "task"
            )
        )
    return select_top_n(local_top_n).withColumn(
        "value_share", F.try_divide("value_count", F.lit(row_count))
    )


def numeric_ranges(
    rows: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute numeric, unparseable and negative counts and the min, max, mean and stddev per string or integer column.

    Values are counted first, so each distinct value is parsed once and the standard deviation can be computed around
    the exact mean without a second scan of the input.
    """
    value, frequency = F.col("value"), F.col("copies")
    with bounded_tasks(rows):
        parsed_counts = materialize(
            _count_values_with_empty_columns(rows, columns).select(
                "column_name",
                parse_double("value_text").alias("value"),
                F.col("value_text").isNotNull().alias("is_filled"),
                F.col("value_count").alias("copies"),
            )
        )
    mean_per_column = parsed_counts.groupBy("column_name").agg(
        weighted_mean("value", "copies").alias("mean")
    )
    count = total(frequency, value.isNotNull())
    sum_squared_deviations = F.sum(frequency * (value - F.col("mean")) ** 2)
    return (
        parsed_counts.join(F.broadcast(mean_per_column), "column_name")
        .groupBy("column_name")
        .agg(
            count.alias("value_count"),
            total(frequency, F.col("is_filled") & value.isNull()).alias(
                "unreadable_count"
            ),
            total(frequency, value < 0).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max("mean").alias("mean_value"),
            F.when(count > 1, F.sqrt(sum_squared_deviations / (count - 1))).alias(
                "stddev_value"
            ),
        )
    )


def _compute_moments_by_null_pattern(values: DataFrame) -> DataFrame:
    """Compute the row count (``size``), per-column ``sums`` and summed pairwise ``products`` for each null pattern.

    Each column is first shifted by its value closest to 0, for numerical stability when all values are large.
    """
    names = values.columns
    offsets = values.agg(*(F.min_by(name, F.abs(name)) for name in names)).first()
    shifted = values.withColumns(
        {name: F.col(name) - offset for name, offset in zip(names, offsets) if offset}
    )
    sums = (
        f"struct(sum({x}) AS plain, sum({x} * {x}) AS squares, min({x}) AS low, max({x}) AS high)"
        for x in names
    )
    products = (f"sum({x} * {y})" for x, y in combinations(names, 2))
    # Append an all-null row so that an empty table still yields a pattern. It does not affect the sums.
    return (
        shifted.unionByName(
            create_local_dataframe(values.sparkSession, [{}], values.schema)
        )
        .groupBy(*map(F.isnull, names))
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({', '.join(sums)})").alias("sums"),
            F.expr(f"array({', '.join(products)})").alias("products"),
        )
    )


def compute_correlations(rows: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over the rows where both are non-null.

    Rows are first aggregated by null pattern. Each correlation is then derived from the few patterns in which both
    measures are present, which avoids exploding the input rows.
    """
    names = sorted(measures)
    values = rows.select(
        *(
            measures[name].cast("double").alias(f"m{index}")
            for index, name in enumerate(names)
        )
    )
    pairs = struct_array(
        (
            {"a": a, "b": b, "column_a": names[a], "column_b": names[b]}
            for a, b in combinations(range(len(names)), 2)
        ),
        "a int, b int, column_a string, column_b string",
    )
    both_non_null = F.col("product").isNotNull()
    x, y = (
        F.when(both_non_null, F.get("sums", index)) for index in ("pair.a", "pair.b")
    )
    count = total("size", both_non_null)

    def compute_comoment(products: Column, left: Column, right: Column) -> Column:
        return F.sum(products) - F.try_divide(
            F.sum(left["plain"]) * F.sum(right["plain"]), count
        )

    denominator = F.sqrt(compute_comoment(x["squares"], x, x)) * F.sqrt(
        compute_comoment(y["squares"], y, y)
    )
    pearson = F.try_divide(compute_comoment(F.col("product"), x, y), denominator)
    # Floating-point error can give a constant column a tiny variance, so detect constants by comparing min and max.
    both_vary = (F.min(x["low"]) < F.max(x["high"])) & (
        F.min(y["low"]) < F.max(y["high"])
    )
    return (
        _compute_moments_by_null_pattern(values)
        .select("size", "sums", F.posexplode("products").alias("position", "product"))
        .withColumn("pair", F.get(pairs, "position"))
        .groupBy("pair.column_a", "pair.column_b")
        .agg(count.alias("pair_count"), F.when(both_vary, pearson).alias("correlation"))
    )


def find_duplicate_keys(rows: DataFrame, key: str = "encounter_id") -> DataFrame:
    """Return the non-null keys that appear in more than one row, with their ``row_count``."""
    counts = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 1)


def repeated_encounters(raw: DataFrame) -> DataFrame:
    """Summarize the duplicate encounter ids in the raw layer.

    A ``variant_count`` of 1 indicates exact duplicates; a higher count indicates conflicting records. Duplicates are
    detected from the id column alone, and only their rows are compared, by hash rather than in full.
    """
    hashed_records = raw.select(
        "encounter_id",
        "upload_id",
        "landed_at",
        record_digest(SOURCE_COLUMNS).alias("record"),
    )
    return (
        KeySet(find_duplicate_keys(raw), "encounter_id")
        .keep(hashed_records)
        .groupBy("encounter_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record").alias("variant_count"),
            F.count_distinct("upload_id").alias("upload_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
