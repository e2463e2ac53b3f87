import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_rows, make_df, sample_data_dir, read_parquet_rows
from wardsight.llm import queries
from wardsight.llm.decision_list import first_matching_rule, learn_rules
from wardsight.llm.labels import is_held_out
from wardsight.llm.quality_rules import apply_quality_rules, learn_quality_rules

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_quality_stats(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_stats_for_edge_cases_and_threshold_boundaries(spark):
    repetitive = f"{prose(1, 9)} {prose(2, 42)} {prose(1, 9)}"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 19),
        prose(0, 20),
        repetitive,
        repetitive.replace(" ", "", 20),
        "a " * 8,
        "a " * 9,
        "#a <b> |",
    ]
    rows = [
        *enumerate(texts),
        (None, repetitive),
        (None, repetitive),
        (99, prose(3, 500_000, vocabulary=6)),
    ]
    result_df = apply_quality_rules(
        with_extra_columns(documents(spark, rows), "kept", "N_Words"), []
    )
    assert_rows(
        result_df.select("doc_id", *BASE_COLUMNS),
        [(doc_id, *reference_quality_stats(text)) for doc_id, text in rows],
    )
    assert result_df.where(F.col("kept") == F.col("base_failed")).count() == 0


def test_learns_conjunctions_in_order_despite_label_noise(spark):
    def is_bad(features: pd.DataFrame) -> pd.Series:
        return (features.a > 0.7) | ((features.b <= 0.3) & (features.c > 0.6))

    rng = np.random.default_rng(0)
    train_pdf, test_pdf = (
        pd.DataFrame(rng.random((3000, 4)), columns=list("abcd")) for _ in range(2)
    )
    rules = learn_rules(train_pdf, is_bad(train_pdf) ^ (rng.random(3000) < 0.03))
    assert [
        {condition.statistic for condition in rule.conditions} for rule in rules[:2]
    ] == [{"a"}, {"b", "c"}]
    assert len(rules) <= 4
    predictions_df = spark.createDataFrame(test_pdf).select(
        first_matching_rule(rules, {name: F.col(name) for name in "abcd"})
    )
    assert (
        [row[0] is not None for row in predictions_df.collect()] == is_bad(test_pdf)
    ).mean() > 0.98


def test_ignores_invalid_labels(spark):
    low_quality_rows = [(i, prose(i, 40).replace(" ", " ### ")) for i in range(20, 30)]
    docs = documents(spark, [*(prose(i, 30 + i) for i in range(20)), *low_quality_rows])
    valid_labels = [(i, int(i < 20)) for i in range(30)]

    def fit_rules(labels: list[tuple]) -> list:
        return learn_quality_rules(
            docs, make_df(spark, labels, "doc_id long, quality int")
        )

    rules = fit_rules([*valid_labels, (None, 0), (3, None), (4, 0), (25, 0), (77, 0)])
    assert_rows(
        apply_quality_rules(docs, rules).select("doc_id", F.col("kept").cast("int")),
        valid_labels,
    )
    assert (
        fit_rules([])
        == fit_rules(valid_labels[:20])
        == fit_rules(valid_labels[20:])
        == []
    )
    assert apply_quality_rules(docs.limit(0), rules).count() == 0


def test_query_matches_reference_stats_and_held_out_labels(spark):
    sf_dir = sample_data_dir("sf0.01")
    result_df = queries.quality_verdicts(spark, sf_dir)
    expected = [
        (row["doc_id"], *reference_quality_stats(row["text"]))
        for row in read_parquet_rows(f"{sf_dir}/documents.parquet")
    ]
    assert_rows(result_df.select("doc_id", *BASE_COLUMNS), expected)
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out_df = result_df.where(is_held_out() & ~F.col("base_failed")).join(
        labels_df, "doc_id"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.97
    )
