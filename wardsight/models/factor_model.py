"""Generalised linear models on categorical factors of arbitrary cardinality.

Fitting uses Newton's method on overlapping blocks of coefficients. The core block is included in every step and
contains the intercept and each factor's most frequent levels, which account for most of the coupling between factors.
Each step also updates one factor's remaining levels (its tail), in round-robin order. A cell has only one level per
factor, so tasks can eliminate a tail from the Hessian level by level (a Schur complement), and only the small core
system is collected to the driver. Tail coefficients stay in tables. If only one factor has a tail, every step is a
full Newton step.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wardsight.functions.literals import literal_array, string_array
from wardsight.models.families import INTERCEPT, Family
from wardsight.operators.joins import LookupTable, union_by_name
from wardsight.sources.tables import create_local_dataframe
from wardsight.sources.workspace import materialize, staged

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of levels per factor in the core block. This affects convergence speed, not the solution.
CORE_LEVELS = 32
MAX_STEPS = 500
_TOLERANCE = 1e-8


def _level_join_key(factor: str, level: Column) -> Column:
    """Build a null-safe string join key for a factor level."""
    return F.concat(F.lit(factor), F.coalesce(F.concat(F.lit("="), level), F.lit("")))


def _compute_core_partial_sums(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-partition sums of the core's diagonal, and of its gradient and Hessian with the tail eliminated."""
    sums = np.zeros((size + 2, size))
    diagonal = sums[0]
    gradient = sums[1]
    hessian = sums[2:]
    for batch in batches:
        indices, residual, weight = batch["parts"].flatten().flatten()
        indices = indices.flatten().to_numpy().reshape(len(indices), -1)
        weight = weight.to_numpy()[:, None]
        parent_indices = batch["parts"].value_parent_indices().to_numpy()[:, None]
        coupling = np.zeros((len(batch), size))
        np.add.at(coupling, (parent_indices, indices), weight)
        np.add.at(diagonal, indices, weight)
        np.add.at(gradient, indices, residual.to_numpy()[:, None])
        np.add.at(hessian, (indices[:, :, None], indices[:, None, :]), weight[:, None])
        scaled_coupling = coupling.T * batch["slack"].to_numpy()
        gradient -= scaled_coupling @ batch["gradient"].to_numpy()
        hessian -= scaled_coupling @ coupling
    yield pa.record_batch({"position": np.flatnonzero(sums), "value": sums[sums != 0]})


def _solve_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve for the minimum-norm Newton step, ignoring directions with near-zero eigenvalues."""
    scale = 1 / np.sqrt(diagonal)
    eigvals, eigvecs = np.linalg.eigh(hessian * np.outer(scale, scale))
    nonzero = eigvals > 1e-12
    return -scale * (
        eigvecs[:, nonzero]
        @ (eigvecs[:, nonzero].T @ (scale * gradient) / eigvals[nonzero])
    )


def _sum_at_indices(values: np.ndarray, indices: Column) -> Column:
    values_array = literal_array(values.tolist(), DoubleType())
    return F.aggregate(
        indices, F.lit(0.0), lambda acc, index: acc + F.get(values_array, index)
    )


class _FitState:
    """Current coefficients. Core index 0 is a placeholder for tail levels, fixed at 0; index 1 is the intercept."""

    def __init__(
        self,
        cells: DataFrame,
        factors: Sequence[str],
        core: Sequence[Row],
        family: Family,
        penalty: float,
    ):
        keys = string_array(level.key for level in core)
        indices = [
            F.array_position(keys, _level_join_key(factor, F.col(factor))).cast("int")
            for factor in factors
        ]
        self._cells = materialize(
            cells.withColumn("places", F.array(*indices, F.lit(1)))
        )
        self._factors = factors
        self._family = family
        self._penalty = penalty
        self._is_free = np.array([False, *(not level.is_held for level in core)])
        self.core = np.array([0.0, core[0].start, *[0.0] * (len(core) - 1)])
        self.tails: dict[str, tuple[LookupTable, Column]] = {}

    def _derivatives(self, factor: str) -> DataFrame:
        """Compute loss derivatives per factor level, in total and per combination of core indices (``parts``)."""
        cells = self._cells.withColumns(
            {
                f"{name}_own": F.lit(0.0)
                for name in self._factors
                if name not in self.tails
            }
        )
        for name, (table, coefficient) in self.tails.items():
            keyed_cells = cells.withColumn("key", _level_join_key(name, F.col(name)))
            cells = table.join(keyed_cells, "inner", [coefficient.alias(f"{name}_own")])
        eta = sum(
            (F.col(f"{name}_own") for name in self._factors),
            _sum_at_indices(self.core, F.col("places")),
        )
        in_tail = F.max(F.col("places")[self._factors.index(factor)]) == 0
        return (
            cells.groupBy(_level_join_key(factor, F.col(factor)).alias("key"), "places")
            .agg(
                F.sum(
                    F.col("visits") * self._family.mean(eta) - F.col("outcome")
                ).alias("residual"),
                F.sum(F.col("visits") * self._family.variance(eta)).alias("weight"),
                F.max(f"{factor}_own").alias("own"),
            )
            .groupBy("key")
            .agg(
                F.collect_list(F.struct("places", "residual", "weight")).alias("parts"),
                F.max("own").alias("own"),
                (F.sum("residual") + self._penalty * F.max("own")).alias("gradient"),
                F.when(in_tail, 1 / (F.sum("weight") + self._penalty))
                .otherwise(0.0)
                .alias("slack"),
            )
        )

    def _core_step(self, levels: DataFrame) -> np.ndarray:
        size, is_free = len(self.core), self._is_free
        partial_sums = levels.mapInArrow(
            partial(_compute_core_partial_sums, size), "position long, value double"
        )
        sums = np.zeros((size + 2, size))
        for position, value in partial_sums.groupBy("position").sum("value").collect():
            sums.flat[position] = value
        if not np.isfinite(sums).all():
            raise ArithmeticError(
                "The factor model's sums are too large to compute with."
            )
        diagonal = sums[0] + self._penalty
        gradient = sums[1] + self._penalty * self.core
        hessian = sums[2:] + self._penalty * np.eye(size)
        step = np.zeros(size)
        step[is_free] = _solve_newton_step(
            gradient[is_free], hessian[is_free][:, is_free], diagonal[is_free]
        )
        return step

    def improve(self, factor: str) -> float:
        """Update the core and one factor's tail, and return the largest undamped change in a linear predictor."""
        with staged(self._derivatives(factor)) as levels:
            core_step = self._core_step(levels)
            core_deltas = F.transform(
                "parts.places", lambda indices: _sum_at_indices(core_step, indices)
            )
            weighted_deltas = F.zip_with(
                "parts.weight", "moves", lambda weight, delta: weight * delta
            )
            tail_step = -F.col("slack") * F.aggregate(
                weighted_deltas, F.col("gradient"), lambda acc, x: acc + x
            )
            max_delta = F.array_max(
                F.transform("moves", lambda delta: F.abs(delta + F.col("step")))
            )
            steps = levels.withColumn("moves", core_deltas).withColumn(
                "step", tail_step
            )
            table = LookupTable(
                steps.select("key", "own", "step", max_delta.alias("move")),
                "key",
                most=F.max("move"),
            )
        # This damping ensures that the Newton step decreases the loss for both families.
        step_norm = table.facts["most"]
        damping = float(np.log1p(step_norm) / step_norm) if step_norm else 1.0
        self.core += damping * core_step
        self.tails[factor] = (table, F.col("own") + damping * F.col("step"))
        return step_norm

    def solve(self, tail_factors: Sequence[str]) -> None:
        """Update the factors round-robin until all converge. The loss is convex, so this is its global minimum."""
        converged_count = 0
        for factor in islice(cycle(tail_factors), MAX_STEPS):
            converged_count = (
                converged_count + 1 if self.improve(factor) < _TOLERANCE else 0
            )
            if converged_count == len(tail_factors):
                return
        raise ArithmeticError(f"The factor model didn't converge in {MAX_STEPS} steps.")


def _aggregate_levels(
    cells: DataFrame, factors: Sequence[str], baselines: Mapping[str, str]
) -> DataFrame:
    def to_struct(factor: str, level: Column) -> Column:
        is_fixed = (level == baselines.get(factor)).eqNullSafe(True)
        fields = {
            "factor": F.lit(factor),
            "level": level,
            "key": _level_join_key(factor, level),
            "is_held": is_fixed,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    structs = [
        to_struct(INTERCEPT, F.lit(None).cast("string")),
        *(to_struct(name, F.col(name)) for name in factors),
    ]
    return materialize(
        cells.select("visits", "outcome", F.inline(F.array(*structs)))
        .groupBy("factor", "level", "key", "is_held")
        .agg(F.sum("visits").alias("visits"), F.sum("outcome").alias("outcome"))
    )


def fit_factors(
    cells: DataFrame,
    factors: Sequence[str],
    family: Family,
    penalty: float = 0.0,
    baselines: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fit an intercept and one coefficient per level by maximum likelihood.

    Args:
        cells: one row per combination of the string ``factors``, with its ``visits`` and their summed ``outcome``.
        family: the GLM family that links the sum of a cell's coefficients to the outcome.
        penalty: L2 regularisation strength. Adds ``penalty / 2`` times the sum of squared coefficients to the loss.
        baselines: the reference level for each factor, whose coefficient is fixed at 0.

    Returns:
        ``factor``, ``level``, ``visits``, ``outcome`` and ``coefficient`` for the intercept and for every level.

    Raises:
        ArithmeticError: if the fit doesn't converge.
    """
    schema = (
        "factor string, level string, visits long, outcome double, coefficient double"
    )
    cells = materialize(cells.withColumn("outcome", F.col("outcome").cast("double")))
    levels = _aggregate_levels(cells, factors, baselines or {})
    # Collect one level beyond the core limit to detect whether a factor has a tail.
    rank = F.row_number().over(
        Window.partitionBy("factor").orderBy(F.desc("is_held"), F.desc("visits"), "key")
    )
    initial = family.link((F.col("outcome") + 0.5) / (F.col("visits") + 1))
    top_levels = (
        levels.withColumns({"rank": rank, "start": initial})
        .filter(F.col("rank") <= CORE_LEVELS + 1)
        .collect()
    )
    if not top_levels:
        default_intercept = {
            "factor": INTERCEPT,
            "visits": 0,
            "outcome": 0.0,
            "coefficient": 0.0,
        }
        return create_local_dataframe(cells.sparkSession, [default_intercept], schema)

    top_levels.sort(key=lambda level: (level.factor != INTERCEPT, level.key))
    core = [level for level in top_levels if level.rank <= CORE_LEVELS]
    fit = _FitState(cells, factors, core, family, penalty)
    fit.solve(
        [level.factor for level in top_levels if level.rank > CORE_LEVELS]
        or factors[:1]
    )

    core_rows = (
        level.asDict() | {"coefficient": value}
        for level, value in zip(core, fit.core[1:], strict=True)
    )
    core_levels = create_local_dataframe(cells.sparkSession, core_rows, schema)
    tails = union_by_name(
        table.rows.select("key", value.alias("coefficient"))
        for table, value in fit.tails.values()
    )
    tail_levels = levels.filter(
        ~F.array_contains(string_array(level.key for level in core), F.col("key"))
    )
    return core_levels.unionByName(
        tail_levels.join(tails.hint("merge"), "key").select(core_levels.columns)
    )
