"""Bootstrap confidence intervals for the efficiency scores.

Uses a Poisson bootstrap: each resample includes each visit a Poisson(1) number of times, which closely approximates
sampling with replacement for groups large enough to be scored. Identical visits can be sampled together and distinct
ones independently, so the cost depends only on the aggregated visit counts and no department has to fit in one task.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.functions import measures
from wardsight.functions.values import is_readmitted_within_30_days
from wardsight.operators.departments import department_scorecard
from wardsight.session import get_parallelism
from wardsight.settings import DEFAULTS, KpiSettings
from wardsight.sources.workspace import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUM_COLUMNS = ("visits", "readmits", "stays", "days")


def _draw_resamples(
    resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each run of one department's cells, their sums in every resample. A cell's draws depend on it alone."""
    cells = (cell for batch in batches for cell in batch.to_pylist())
    for department, department_cells in groupby(
        cells, key=itemgetter("medical_specialty")
    ):
        sums = np.zeros((len(_SUM_COLUMNS), resamples))
        for cell in department_cells:
            sampled_counts = np.random.default_rng(cell["seed"] % 2**64).poisson(
                cell["visits"], resamples
            )
            stay = cell["stay_days"]
            sums += np.outer(
                [1, cell["is_readmitted"], stay is not None, stay or 0.0],
                sampled_counts,
            )
        keys = {
            "medical_specialty": pa.repeat(department, resamples),
            "resample": np.arange(resamples),
        }
        yield pa.record_batch(keys | dict(zip(_SUM_COLUMNS, sums)))


def bootstrap_score_intervals(
    counts: DataFrame,
    settings: KpiSettings = DEFAULTS,
    confidence: float = 0.9,
    resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return each department's score with a percentile bootstrap interval at the given ``confidence`` level.

    All departments are rescored in every resample, without rounding. Results are deterministic for a given input
    and seed, regardless of partitioning.
    """
    counts = materialize(counts)
    scorecard = materialize(department_scorecard(counts, settings))
    cell_keys = ["medical_specialty", "stay_days", "is_readmitted"]
    sums_schema = "medical_specialty string, resample long, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    resampled = materialize(
        counts.groupBy(
            "medical_specialty",
            "stay_days",
            is_readmitted_within_30_days().alias("is_readmitted"),
        )
        .agg(F.sum("visits").alias("visits"))
        .join(scorecard.hint("merge"), "medical_specialty", "semi")
        .withColumn("seed", F.xxhash64(F.lit(seed), *cell_keys))
        .repartitionByRange(get_parallelism(counts.sparkSession), *cell_keys)
        .sortWithinPartitions(cell_keys)
        .mapInArrow(partial(_draw_resamples, resamples), sums_schema)
        .groupBy("medical_specialty", "resample")
        .agg(
            F.try_divide(F.sum("days"), F.sum("stays")).alias("stay"),
            measures.percentage(F.sum("readmits"), F.sum("visits")).alias("rate"),
        )
    )
    bounds_per_resample = resampled.groupBy("resample").agg(
        measures.score_bounds("stay", "rate").alias("bounds")
    )
    score = measures.compute_efficiency_score(
        F.col("stay"), F.col("rate"), F.col("bounds"), settings.stay_weight
    )
    intervals = (
        resampled.join(F.broadcast(bounds_per_resample), "resample")
        .groupBy("medical_specialty")
        .agg(
            F.percentile(score, [(1 - confidence) / 2, (1 + confidence) / 2]).alias(
                "ends"
            )
        )
    )
    # Round off floating-point differences caused by the order in which partial sums are added.
    low, high = (
        F.when(F.col("efficiency_score").isNotNull(), F.round(F.col("ends")[index], 6))
        for index in (0, 1)
    )
    return scorecard.join(intervals.hint("merge"), "medical_specialty", "left").select(
        "medical_specialty",
        "total_visits",
        "efficiency_score",
        low.alias("score_low"),
        high.alias("score_high"),
    )
