"""Detect near-duplicate embeddings with an exact epsilon grid order join.

Spark sorts the distinct vectors into grid order and stores them in blocks. The join recursively splits the sequence
into intervals and prunes interval pairs that are provably too far apart, using DataFrame joins down to the block level
and then continuing within each task. Tasks emit neighbour counts and a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsight.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    run_start_mask,
    iter_slices,
)
from wardsight.llm.components import connected_components, to_star_edges
from wardsight.llm.grid_order import (
    NUM_AXES,
    Interval,
    find_similar_pairs,
    cosine_to_epsilon,
    project_vectors,
    normalise_vectors,
)
from wardsight.llm.staging import StageStore, join_stored_columns, staging
from wardsight.sources.workspace import materialize

MIN_COSINE = 0.98
BLOCK_VALUES = 2**18

# PCA uses only this many leading dimensions, which bounds the size of the scatter matrix collected to the driver.
_MAX_PCA_DIMENSIONS = 1024
# Each pruning level splits an interval into up to 2 ** _STEP_BITS subintervals.
_STEP_BITS = 5


def _is_comparable() -> Column:
    def is_invalid(value: Column) -> Column:
        return value.isNull() | F.isnan(value) | (F.abs(value) == float("inf"))

    is_valid_vector = ~F.exists("embedding", is_invalid) & F.exists(
        "embedding", lambda value: value != 0
    )
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_valid_vector


def _dedup_key() -> Column:
    """Build the exact deduplication key. Vectors are only compared within a ``space`` (same label and dimension)."""
    space = F.concat_ws(" ", F.size("embedding"), F.col("label").cast("string"))
    return F.struct(space.alias("space"), F.col("embedding").alias("vector"))


def _batch_by_space(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that share one ``space`` and hold up to about ``target_size`` vector elements."""
    for batch in batches:
        starts = np.flatnonzero(
            run_start_mask(batch["space"].dictionary_encode().indices.to_numpy())
        )
        for group in (
            batch[start:end] for start, end in pairwise([*starts, len(batch)])
        ):
            yield from (
                group[rows] for rows in iter_slices(group["vector"], target_size)
            )


def _principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of within-space variance over all vectors, returned as matrix columns."""
    n_dims = min(
        vectors.agg(F.max(F.size("vector"))).first()[0] or 1, _MAX_PCA_DIMENSIONS
    )
    block_size = BLOCK_VALUES

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scatter = np.zeros((n_dims, n_dims))
        for chunk in _batch_by_space(batches, block_size):
            unit_vectors = normalise_vectors(chunk["vector"])[:, :n_dims]
            centred = unit_vectors - unit_vectors.mean(axis=0)
            scatter[: unit_vectors.shape[1], : unit_vectors.shape[1]] += (
                centred.T @ centred
            )
        yield {"cell": np.arange(scatter.size), "value": scatter.ravel()}

    cells = (
        map_batches(vectors, compute_scatter, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    scatter = np.bincount(
        *(column.to_numpy() for column in cells.columns), minlength=n_dims**2
    ).reshape(n_dims, n_dims)
    return np.pad(
        np.linalg.eigh(scatter).eigenvectors[:, ::-1], [(0, 0), (0, NUM_AXES)]
    )[:, :NUM_AXES]


def _blocks(vectors: DataFrame, axes: np.ndarray, min_cosine: float) -> DataFrame:
    """Sort vectors into grid order and pack them into blocks with bounding boxes.

    The ``interval`` ids increase in grid order but are not consecutive.
    """
    block_size = BLOCK_VALUES

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _batch_by_space(batches, block_size):
            cells = np.floor(
                project_vectors(normalise_vectors(chunk["vector"]), axes)
                / cosine_to_epsilon(min_cosine)
            ).astype(np.int32)
            yield dict(
                zip(chunk.column_names, chunk.columns),
                cell=to_list_array(cells.ravel(), np.arange(len(chunk) + 1) * NUM_AXES),
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _batch_by_space(batches, block_size):
            unit_vectors = normalise_vectors(chunk["vector"])
            coordinates = project_vectors(unit_vectors, axes)
            members = np.stack(
                [chunk[name].to_numpy() for name in ("serial", "vec_id", "copies")],
                axis=1,
            )
            yield {
                "space": chunk["space"][:1],
                "low": [coordinates.min(axis=0)],
                "high": [coordinates.max(axis=0)],
                "members": [members.tobytes()],
                "units": [unit_vectors.tobytes()],
            }

    with_cells = map_batches(
        vectors,
        assign_cells,
        vectors.withColumn("cell", F.lit(None).cast("array<int>")).schema,
    )
    # Including ``serial`` in the sort key spreads a dense cell across partitions to avoid skew.
    sorted_vectors = with_cells.orderBy("space", "cell", "serial").drop("cell")
    schema = "space string, low array<double>, high array<double>, members binary, units binary"
    return map_batches(sorted_vectors, pack_blocks, schema).withColumn(
        "interval", F.monotonically_increasing_id()
    )


def _candidate_block_pairs(
    stages: StageStore, blocks: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the ``left`` and ``right`` ids of block pairs that may contain similar vectors.

    At each pruning level, an interval is the set of blocks whose ids share a bit prefix.
    """
    used_bits = blocks.agg(F.bit_or("interval")).first()[0] or 0
    shifts = [
        0,
        *[bit for bit in range(63) if used_bits >> bit & 1][_STEP_BITS::_STEP_BITS],
        63,
    ]
    pairs = blocks.select(
        "space", F.lit(0).alias("left"), F.lit(0).alias("right")
    ).distinct()
    gaps = (
        F.expr(
            f"greatest(left_low[{axis}] - right_high[{axis}], right_low[{axis}] - left_high[{axis}], 0)"
        )
        for axis in range(NUM_AXES)
    )
    is_candidate = (F.col("left") <= F.col("right")) & (
        F.sqrt(sum(gap**2 for gap in gaps)) <= cosine_to_epsilon(min_cosine)
    )
    for coarse_shift, fine_shift in pairwise(reversed(shifts)):
        boxes = blocks.groupBy(
            "space",
            F.shiftright("interval", coarse_shift),
            F.shiftright("interval", fine_shift),
        ).agg(
            F.array(*(F.min(F.col("low")[axis]) for axis in range(NUM_AXES))),
            F.array(*(F.max(F.col("high")[axis]) for axis in range(NUM_AXES))),
        )
        for side in ("left", "right"):
            side_boxes = boxes.toDF(
                "space", side, f"{side}_part", f"{side}_low", f"{side}_high"
            )
            pairs = pairs.join(side_boxes, ["space", side]).withColumn(
                side, F.col(f"{side}_part")
            )
        pairs = stages.store(
            pairs.filter(is_candidate).select("space", "left", "right")
        )
    return pairs.drop("space")


def _join_block_pair(pair: dict, axes: np.ndarray, min_cosine: float) -> Columns:
    """Join two blocks and return each matched vector with its neighbour count and local component id."""
    sides = ["left"] if pair["left"] == pair["right"] else ["left", "right"]
    members = [
        np.frombuffer(pair[f"{side}_members"], np.int64).reshape(-1, 3)
        for side in sides
    ]
    intervals = []
    for side, rows, offset in zip(sides, members, (0, len(members[0]))):
        unit_vectors = np.frombuffer(pair[f"{side}_units"]).reshape(len(rows), -1)
        intervals.append(
            Interval(offset, unit_vectors, project_vectors(unit_vectors, axes))
        )
    serials, ids, copy_counts = np.concatenate(members).T

    degrees = np.zeros(len(ids), np.int64)
    forests = [np.zeros((2, 0), np.int64)]
    for rows, columns in find_similar_pairs(intervals[0], intervals[-1], min_cosine):
        np.add.at(degrees, rows, copy_counts[columns])
        np.add.at(degrees, columns, copy_counts[rows])
        forests.append(to_star_edges(rows, columns))
    leaves, roots = to_star_edges(*np.concatenate(forests, axis=1))
    root_ids, matched = ids.copy(), degrees > 0
    root_ids[leaves] = ids[roots]
    return {
        "serial": serials[matched],
        "vec_id": ids[matched],
        "links": degrees[matched],
        "partner": root_ids[matched],
    }


def _find_similarity_edges(
    stages: StageStore, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    axes = _principal_axes(vectors)
    blocks = stages.store(_blocks(vectors, axes, min_cosine))
    pairs = _candidate_block_pairs(stages, blocks, min_cosine)
    for side in ("left", "right"):
        side_blocks = blocks.select("interval", "members", "units").toDF(
            side, f"{side}_members", f"{side}_units"
        )
        pairs = pairs.join(side_blocks, side)

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _join_block_pair(pair, axes, min_cosine)
            for batch in batches
            for pair in batch.to_pylist()
        )

    return stages.store(
        map_batches(
            pairs, join_blocks, "serial long, vec_id long, links long, partner long"
        )
    )


def mark_near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a DataFrame with ``vec_id``, ``embedding`` and ``label``.

    Two rows are neighbours if they have the same label and dimension, and a double-precision cosine similarity of at
    least ``min_cosine``. Every such pair is found. ``n_links`` is a row's neighbour count, ``component_id`` is the
    smallest id in its connected component, and ``kept`` is true for the rows with that id.

    A row has no neighbours if its id or label is null, or if its vector is null, empty, all zeros or contains a null
    or non-finite value. Duplicate rows count as neighbours. Existing columns with the three output names are replaced.
    """
    if not -1 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least -1 and below 1.")
    with staging(embeddings.sparkSession) as stages:
        distinct_vectors = (
            embeddings.filter(_is_comparable())
            .groupBy(_dedup_key().alias("key"))
            .agg(
                F.min("vec_id").cast("long").alias("vec_id"),
                F.count("*").alias("copies"),
            )
            .select("key.*", "vec_id", "copies")
            .sortWithinPartitions("space")
        )
        vectors = stages.store(
            distinct_vectors.withColumn("serial", F.monotonically_increasing_id())
        )
        edges = _find_similarity_edges(stages, vectors, min_cosine)
        components = connected_components(
            stages, edges.select("vec_id", "partner").distinct()
        )
        results = materialize(
            vectors.join(
                edges.groupBy("serial").agg(F.sum("links").alias("links")),
                "serial",
                "left",
            )
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select(
                F.struct("space", "vector").alias("key"),
                (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"),
            )
            .filter(F.col("n_links") > 0)
        )
    annotated = join_stored_columns(
        embeddings, F.when(F.col("vec_id").isNotNull(), _dedup_key()), results
    ).withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )
    return annotated.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
