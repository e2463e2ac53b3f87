import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import reference_components, with_extra_columns
from tests.support import assert_rows, make_df
from wardsight.llm.embedding_join import mark_near_duplicate_vectors
from wardsight.llm.grid_order import Interval, find_similar_pairs

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def vector_with_cosine(cosine: float) -> list[float]:
    return [cosine, math.sqrt(1 - cosine**2)]


def test_edge_cases_match_hand_computed_result(spark):
    linked = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (4, [1e300, -0.0], 1),
        (6, vector_with_cosine(0.980001), 1),
    ]
    linked += [(7, vector_with_cosine(0.979999), 1)]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2 + [[1.0, 0.0, 0.0], [-1.0, 0.0]]
    isolated = [(10 + i, vector, 1) for i, vector in enumerate(vectors)]
    isolated += [
        (1, [1.0, 0.0], 2),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
    ]
    marked_df = mark_near_duplicate_vectors(
        with_extra_columns(make_df(spark, linked + isolated, SCHEMA), "kept", "n_links")
    )
    expected = [
        (5, 3, 4, False),
        (5, 3, 4, False),
        (4, 3, 4, True),
        (6, 4, 4, False),
        (7, 1, 4, False),
    ]
    assert_rows(
        marked_df.select(RESULT_COLUMNS),
        expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated],
    )
    assert marked_df.first()["a.b"] == "clutter"


@pytest.mark.parametrize(("dimensions", "block_vectors"), [(4, 7), (24, 400)])
def test_finds_all_similar_pairs(
    spark, few_partitions, monkeypatch, dimensions, block_vectors
):
    monkeypatch.setattr(
        "wardsight.llm.embedding_join.BLOCK_VALUES", dimensions * block_vectors
    )
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(150, dimensions))[rng.integers(150, size=1200)]
    vectors += 0.14 * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    labels = (rng.random(1200) < 0.2).astype(int).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.98
    edges = [
        (a, b)
        for a, b in combinations(range(1200), 2)
        if labels[a] == labels[b] and is_similar[a, b]
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_components(range(1200), edges)
    marked_df = mark_near_duplicate_vectors(
        make_df(spark, list(zip(range(1200), vectors.tolist(), labels)), SCHEMA)
    )
    assert_rows(
        marked_df.select(RESULT_COLUMNS),
        [
            (node, degrees[node], root, node == root)
            for node, root in components.items()
        ],
    )


def test_prunes_distant_intervals():
    unit_vectors = np.ones((500, 1))
    assert not list(
        find_similar_pairs(
            Interval(0, unit_vectors, unit_vectors),
            Interval(0, unit_vectors, unit_vectors + 0.21),
            0.98,
        )
    )
    assert list(
        find_similar_pairs(
            Interval(0, unit_vectors, unit_vectors),
            Interval(0, unit_vectors, unit_vectors + 0.19),
            0.98,
        )
    )


def test_empty_table(spark):
    assert mark_near_duplicate_vectors(make_df(spark, [], SCHEMA)).count() == 0
