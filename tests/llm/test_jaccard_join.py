import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    reference_components,
    with_extra_columns,
)
from tests.support import assert_rows, make_df
from wardsight.llm.components import connected_components
from wardsight.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from wardsight.llm.shingle_sets import SimilarityConfig
from wardsight.llm.staging import staging


def reference_near_duplicates(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        size = similarity.shingle_words
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
            if words
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sets_with_id, 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    components = reference_components(dict(sets_with_id), edges)
    return [
        (doc_id, len(shingles), components.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def assert_matches_reference(
    docs, similarity: SimilarityConfig = SimilarityConfig()
) -> None:
    expected = reference_near_duplicates(
        docs.select("doc_id", "text").collect(), similarity
    )
    assert_rows(near_duplicate_components(docs, similarity), expected)


def test_edge_case_rows_and_exact_threshold(spark):
    long_text = prose(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Ä b",
        "ä b",
        "a b c d e f g h",
        "A  b\tc d e f g h i",
        "b c d e f g h j",
    ]
    id_edge_cases = [
        (None, "one"),
        (90, prose(2, 50)),
        (90, prose(2, 50)),
        (91, prose(2, 50)),
        (91, "two"),
        (92, "two"),
    ]
    docs = documents(
        spark,
        [*texts, long_text, replace_random_words(long_text, 0, 200), *id_edge_cases],
    )
    assert_matches_reference(with_extra_columns(docs, "component_id"))


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(1, 60)])
def test_near_duplicate_chains_and_clusters(
    spark, few_partitions, monkeypatch, similarity
):
    monkeypatch.setattr("wardsight.llm.jaccard_join.TILE_GROUPS", 10)
    monkeypatch.setattr("wardsight.llm.jaccard_join.FIRST_PARTNERS", 1)
    monkeypatch.setattr("wardsight.llm.jaccard_join.PASS_GROWTH", 15)
    monkeypatch.setattr("wardsight.llm.gram_counts.BLOCK_BYTES", 10_000)
    chain = [prose(0, 70)]
    for seed in range(60):
        chain.append(replace_random_words(chain[-1], seed, 1 + seed % 2))
    cluster = [
        replace_random_words(prose(1, 60), seed, seed % 5) for seed in range(200)
    ]
    short_texts = [prose(seed, 3 + seed % 9, vocabulary=25) for seed in range(250)]
    texts = [
        *chain,
        *cluster,
        *short_texts,
        *(f"{prose(2, 30)} {prose(seed, seed % 12)}" for seed in range(40)),
    ]
    random.Random(0).shuffle(texts)
    assert_matches_reference(documents(spark, texts), similarity)


def test_keeps_one_document_per_group(spark):
    text = prose(0, 100)
    docs = documents(
        spark,
        [(7, text), *[(3, f"{text} more")] * 2, (9, "other"), (None, text), (4, None)],
    )
    deduplicated_df = drop_near_duplicates(with_extra_columns(docs))
    assert deduplicated_df.columns == with_extra_columns(docs).columns
    assert_rows(deduplicated_df.select("doc_id"), [(3,), (9,), (None,), (4,)])


def test_empty_table(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0


def test_connected_components_above_per_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr("wardsight.llm.components.LINKS_PER_TASK", 40)
    rng = random.Random(0)
    path = rng.sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((900, node) for node in range(500, 650)), (7, 7)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    rng.shuffle(edges)
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with staging(spark) as stages:
        components_df = connected_components(
            stages, make_df(spark, edges, "a long, b long")
        )
        assert_rows(
            components_df,
            [(node, root) for node, root in expected.items() if node != root],
        )


def test_null_id_rows_are_deduplicated_without_partition_skew(spark, many_partitions):
    null_id_rows = [(None, prose(seed % 200, 8)) for seed in range(400)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*null_id_rows, (1, prose(0, 8)), (2, prose(0, 8))])
    )
    rows = deduplicated_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [*null_id_rows[:200], (1, prose(0, 8))]
    )
    assert max(Counter(row.task for row in rows).values()) < 0.7 * len(rows)
