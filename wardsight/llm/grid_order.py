"""Epsilon grid order join of two blocks of unit vectors, following Böhm, Braunmüller, Krebs and Kriegel (2001).

Vectors are sorted by the grid cells of their leading principal coordinates, so each interval of the sequence has a
small bounding box. Projection never increases distances, so interval pairs whose bounding boxes are more than epsilon
apart can be pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NUM_AXES = 12

_LEAF_SIZE = 128


def cosine_to_epsilon(min_cosine: float) -> float:
    """Convert a cosine similarity threshold to a Euclidean distance between unit vectors.

    A small tolerance is added so that rounding errors never drop a matching pair.
    """
    return math.sqrt(2 - 2 * min_cosine) + 1e-6


def normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors of equal dimension without overflow, returning one per matrix row."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def project_vectors(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto the columns of ``axes``, treating dimensions missing from either side as zero."""
    n_dims = min(unit_vectors.shape[1], len(axes))
    return unit_vectors[:, :n_dims] @ axes[:n_dims]


@dataclass(frozen=True)
class Interval:
    """A contiguous range of vectors in a block, starting at row index ``first``."""

    first: int
    units: np.ndarray
    coordinates: np.ndarray

    def __len__(self) -> int:
        return len(self.units)

    def halves(self) -> list["Interval"]:
        slices = (slice(0, len(self) // 2), slice(len(self) // 2, None))
        return [
            Interval(self.first + half.start, self.units[half], self.coordinates[half])
            for half in slices
        ]

    def distance(self, other: "Interval") -> float:
        """Return the minimum Euclidean distance between the two intervals' bounding boxes."""
        coords = self.coordinates
        other_coords = other.coordinates
        gaps = np.maximum(
            coords.min(axis=0) - other_coords.max(axis=0),
            other_coords.min(axis=0) - coords.max(axis=0),
        )
        return float(np.linalg.norm(gaps.clip(min=0)))


def find_similar_pairs(
    left: Interval, right: Interval, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all pairs with a cosine similarity of at least ``min_cosine``, in bounded batches.

    Pass the same interval as ``left`` and ``right`` for a self-join.
    """
    if left.distance(right) > cosine_to_epsilon(min_cosine):
        return
    if max(len(left), len(right)) <= _LEAF_SIZE:
        is_similar = left.units @ right.units.T >= min_cosine
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        if len(rows):
            yield left.first + rows, right.first + columns
        return
    if left is right:
        lower, upper = left.halves()
        interval_pairs = [(lower, lower), (lower, upper), (upper, upper)]
    elif len(left) > len(right):
        interval_pairs = [(half, right) for half in left.halves()]
    else:
        interval_pairs = [(left, half) for half in right.halves()]
    for pair in interval_pairs:
        yield from find_similar_pairs(*pair, min_cosine)
