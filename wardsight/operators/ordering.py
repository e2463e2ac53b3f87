"""Row numbers, running totals and lead values that avoid moving a whole table or group into a single partition."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardsight.functions.literals import literal_array
from wardsight.operators.joins import find_hot_keys
from wardsight.session import get_shuffle_partitions
from wardsight.sources.workspace import materialize


def with_global_row_number(rows: DataFrame, *order_by: Column) -> DataFrame:
    """Add a global 1-based row number as ``place``. The sort order must have no ties.

    Rows are sorted across partitions, and each partition is offset by the row count of the preceding ones. Only
    per-partition statistics are collected to the driver.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_rows.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_row_id
        next_row_number += row_count
    offset = F.get(literal_array(offsets, LongType()), "_slice")
    return sorted_rows.select(
        *rows.columns, (F.col("_serial") + offset).cast("int").alias("place")
    )


def rank_top_n(rows: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``place``. Only those rows are moved to a single partition."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_running_total(
    rows: DataFrame, group_col: str, order_col: str, weight_col: str
) -> DataFrame:
    """Add the group's cumulative sum through the current row (``running_total``) and overall sum (``group_total``).

    Rows are split into range partitions of similar size. Each partition is summed independently and offset by the
    group's total in the preceding partitions. ``group_col`` must not contain nulls.
    """
    partitioned = materialize(
        rows.repartitionByRange(group_col, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            group_col,
            "_slice",
            (
                F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    local_window = Window.partitionBy(group_col, "_slice").orderBy(order_col)
    return partitioned.join(offsets.hint("merge"), [group_col, "_slice"]).select(
        *rows.columns,
        (F.col("_offset") + F.sum(weight_col).over(local_window)).alias(
            "running_total"
        ),
        "group_total"
    )


@dataclass(frozen=True)
class Sequences:
    """A skew-aware window, partitioned by a non-null ``key`` and ordered by the numeric column ``order``.

    Rows of the ``hot`` keys are processed in range buckets, with ``cuts`` as the bucket boundaries.
    """

    key: str
    order: str
    hot: Sequence = ()
    cuts: Sequence[float] = ()

    @classmethod
    def balanced_for(cls, rows: DataFrame, key: str, order_col: str) -> "Sequences":
        """Detect hot keys and compute quantile boundaries that split their rows into buckets of similar size."""
        hot_keys = [value for value in find_hot_keys(rows, key) if value is not None]
        if not hot_keys:
            return cls(key, order_col)
        # Buckets are hash-partitioned, so several per partition are needed for an even distribution.
        num_buckets = 4 * get_shuffle_partitions(rows.sparkSession)
        probabilities = [index / num_buckets for index in range(1, num_buckets)]
        boundaries = rows.filter(F.col(key).isin(hot_keys)).approxQuantile(
            order_col, probabilities, 0.25 / num_buckets
        )
        return cls(key, order_col, hot_keys, sorted(set(boundaries)))

    def with_next(self, rows: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the next row's ``value_col`` as ``output_col``, or null for the last row of each key.

        The key and order columns must uniquely identify a row.
        """
        if not self.cuts:
            return rows.withColumn(
                output_col,
                F.lead(value_col).over(
                    Window.partitionBy(self.key).orderBy(self.order)
                ),
            )

        is_hot = F.col(self.key).isin(list(self.hot))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=self.order,
            outputCol="_range",
        )
        bucketed = bucketizer.transform(rows).withColumn(
            "_slice", F.when(is_hot, F.col("_range").cast("int")).otherwise(0)
        )
        # Copy each bucket's first row into the previous bucket so that lead() works across bucket boundaries.
        boundary_rows = (
            bucketed.filter(is_hot)
            .groupBy(self.key, "_slice")
            .agg(F.min(F.struct(self.order, value_col)).alias("first"))
            .withColumn(
                "_slice",
                F.lag("_slice").over(Window.partitionBy(self.key).orderBy("_slice")),
            )
            .filter(F.col("_slice").isNotNull())
            .select(self.key, "_slice", "first.*", F.lit(True).alias("_is_bridge"))
        )
        return (
            bucketed.unionByName(boundary_rows, allowMissingColumns=True)
            .withColumn(
                output_col,
                F.lead(value_col).over(
                    Window.partitionBy(self.key, "_slice").orderBy(self.order)
                ),
            )
            .filter(F.col("_is_bridge").isNull())
            .select(*rows.columns, output_col)
        )
