"""Backfill a streaming job's output by replaying a stored table through it."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.session import run_in_parallel
from wardsight.sources.files import Folder
from wardsight.streaming.runner import read_parquet_stream


def _build_range_filters(
    df: DataFrame, order_col: str, num_ranges: int
) -> list[Column]:
    """Build filters splitting all rows into up to ``num_ranges`` similar-sized ranges. Nulls go in the first."""
    percentiles = [index / num_ranges for index in range(1, num_ranges + 1)]
    upper_bounds = (
        df.agg(
            F.array_distinct(F.percentile_approx(order_col, percentiles, 100)).cast(
                "array<string>"
            )
        ).first()[0]
        or []
    )
    value = F.col(order_col)
    split_points = [
        F.lit(bound).cast(df.schema[order_col].dataType) for bound in upper_bounds[:-1]
    ]
    if not split_points:
        return [F.lit(True)]
    middle_filters = [
        (value > low) & (value <= high) for low, high in pairwise(split_points)
    ]
    return [
        value.isNull() | (value <= split_points[0]),
        *middle_filters,
        value > split_points[-1],
    ]


def replay[Result](
    df: DataFrame,
    order_col: str,
    folder: str,
    run_job: Callable[[DataFrame], Result],
    num_deliveries: int = 3,
) -> Result:
    """Land ``df`` as Parquet files in ``<folder>/landed``, in several deliveries of ascending ``order_col``.

    ``run_job`` is called with a new stream over those files after each delivery, as it would be by a scheduler, so it
    stops and resumes from its checkpoint between deliveries. Returns the result of the last run.
    """
    spark = df.sparkSession
    replay_dir = Folder(df.sparkSession, folder)
    deliveries = {
        f"delivery-{index}": df.filter(predicate)
        for index, predicate in enumerate(
            _build_range_filters(df, order_col, num_deliveries)
        )
    }
    run_in_parallel(
        spark,
        *(
            partial(delivery_df.write.parquet, f"{folder}/waiting/{name}")
            for name, delivery_df in deliveries.items()
        ),
    )
    replay_dir.create("landed")
    for name in deliveries:
        replay_dir.move(f"waiting/{name}", f"landed/{name}")
        result = run_job(read_parquet_stream(spark, f"{folder}/landed", df.schema))
    return result
