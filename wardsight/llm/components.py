"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsight.llm.batches import Columns, map_batches
from wardsight.llm.staging import StageStore

LINKS_PER_TASK = 500_000


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_edges(edges: DataFrame, n_edges: int) -> DataFrame:
    """Contract bounded chunks of edges into stars, preserving connectivity.

    Each output edge points from a ``node`` to a smaller ``component`` id.
    """
    chunk_size = LINKS_PER_TASK

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= chunk_size:
                combined = pa.concat_batches(buffer)
                buffer = [combined[chunk_size:]]
                yield combined[:chunk_size]
        if buffer:
            yield pa.concat_batches(buffer)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            yield dict(
                zip(
                    ("node", "component"),
                    to_star_edges(*(column.to_numpy() for column in chunk.columns)),
                )
            )

    return map_batches(
        edges.coalesce(math.ceil(n_edges / chunk_size) or 1),
        contract,
        "node long, component long",
    )


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Apply one step of pointer jumping, preserving connectivity.

    An edge to a node's parent is redirected to its grandparent. Any other edge moves to its endpoints' parents.
    """
    src_parents = parents.toDF("node", "parent")
    dst_parents = parents.toDF("component", "other_parent")
    new_src = F.when(F.col("component") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(src_parents, "node").join(dst_parents, "component", "left")
    return joined.select(
        new_src.alias("left"), F.coalesce("other_parent", "component").alias("right")
    ).distinct()


def connected_components(stages: StageStore, edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. These root nodes are omitted.

    ``edges`` must have two non-null integer columns. Each iteration makes every node's smallest neighbour its parent
    and halves the parent paths, so the number of iterations is logarithmic in the component size. Parents are
    computed with partial aggregation and materialized before the join, so Spark can handle skew from high-degree nodes.
    """
    while True:
        edges = stages.store(_contract_edges(*stages.measure(edges)))
        endpoints = edges.unionByName(
            edges.select(F.col("component").alias("node")), allowMissingColumns=True
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("component").alias("component"), F.count("*").alias("links")
        )
        parents, n_unconverged = stages.measure(
            node_stats.filter(F.col("component").isNotNull()), F.col("links") > 1
        )
        if not n_unconverged:
            return parents.drop("links")
        edges = _shortcut_edges(edges, parents.drop("links"))
