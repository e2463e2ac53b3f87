"""Approximate aggregations using mergeable, bounded-size sketches, computed in one pass with a bounded shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.functions.literals import string_array
from wardsight.functions.measures import total
from wardsight.functions.periods import period_start
from wardsight.functions.values import department, numeric_column
from wardsight.sources.tables import create_local_dataframe

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.1 percent with 99 percent confidence.
KLL_SIZE = 4000
_MERGE_GROUPS = 256


def _summarise(df: DataFrame, build_template: str, merge_template: str) -> DataFrame:
    """Return one row per column with its ``column_name``, ``total_rows``, ``filled_count`` and ``sketch``.

    ``build_template`` and ``merge_template`` are SQL aggregates with a ``{}`` placeholder for their argument. Partial
    sketches are merged in two stages, since a global aggregate would send all of them to a single task.
    """
    sketch_exprs = (
        f"struct(count(`{name}`) AS filled_count, {build_template.format(f'`{name}`')} AS sketch)"
        for name in df.columns
    )
    return (
        df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(f"array({', '.join(sketch_exprs)})").alias("parts"),
        )
        .select("total_rows", F.posexplode("parts").alias("position", "part"))
        .groupBy(F.get(string_array(df.columns), "position").alias("column_name"))
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("part.filled_count").alias("filled_count"),
            F.expr(merge_template.format("part.sketch")).alias("sketch"),
        )
    )


def _add_missing_summary_rows(
    summaries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Ensure that every column has a summary row, even if the input table is empty."""
    column_names_df = create_local_dataframe(
        summaries.sparkSession,
        ({"column_name": name} for name in columns),
        "column_name string",
    )
    return column_names_df.join(summaries, "column_name", "left").fillna(
        0, ["filled_count"]
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed_df = df.selectExpr(
        *(f"nvl2(`{name}`, xxhash64(`{name}`), NULL) AS `{name}`" for name in columns)
    )
    summaries = _summarise(
        hashed_df, f"hll_sketch_agg({{}}, {HLL_LOG_REGISTERS})", "hll_union_agg({})"
    )
    estimate = F.zeroifnull(F.hll_sketch_estimate("sketch")).alias("approx_distinct")
    return _add_missing_summary_rows(summaries, columns).select(
        "column_name", "filled_count", estimate
    )


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Return approximate percentiles for each column. Every estimate is a value that occurs in the column."""
    numeric_df = df.select(*(numeric_column(df, name).alias(name) for name in columns))
    summaries = _summarise(
        numeric_df,
        f"kll_sketch_agg_double({{}}, {KLL_SIZE})",
        f"kll_merge_agg_double({{}}, {KLL_SIZE})",
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    return (
        _add_missing_summary_rows(summaries, columns)
        .withColumn("quantiles", F.when(F.col("filled_count") > 0, quantiles))
        .select(
            "*",
            F.posexplode(F.lit(list(percentiles))).alias("position", "percentile_rank"),
        )
        .select(
            "column_name",
            "percentile_rank",
            F.col("filled_count").alias("value_count"),
            F.get("quantiles", "position").alias("approx_value"),
        )
    )


def find_frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Return ``column_name``, ``value`` and ``approx_count`` for each frequent value, including null.

    All columns must have the same type. The result includes every value with a frequency of at least ``min_share``
    and none below half of that. Both bounds are guaranteed: the frequent-items sketch has a maximum error of
    3.5 / capacity of the row count, which here is less than a quarter of ``min_share``.
    """
    capacity = math.ceil(16 / min_share)
    summaries = _summarise(
        df,
        f"approx_top_k_accumulate({{}}, {capacity})",
        f"approx_top_k_combine({{}}, {capacity})",
    )
    return (
        summaries.selectExpr(
            "column_name",
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {capacity}))",
        )
        .filter(F.col("count") >= F.col("total_rows") * (0.75 * min_share))
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("approx_count"),
        )
    )


def build_monthly_patient_sketches(raw: DataFrame) -> DataFrame:
    """Return the visit count and an HLL sketch of patient ids per department and landing month."""
    return raw.groupBy(
        period_start("landed_at", "month").alias("landed_month"),
        department().alias("medical_specialty"),
    ).agg(
        F.count("*").alias("total_visits"),
        F.hll_sketch_agg("patient_nbr", HLL_LOG_REGISTERS).alias("patient_sketch"),
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per department from any set of monthly sketches.

    The grand total row has a null department.
    """
    return sketches.rollup("medical_specialty").agg(
        total("total_visits").alias("total_visits"),
        F.hll_sketch_estimate(F.hll_union_agg("patient_sketch")).alias(
            "approx_patients"
        ),
    )
