import math
from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_rows
from wardsight.llm.backoff_scoring import score_documents


def reference_score(
    text: str | None, corpus: list[str | None], order: int
) -> tuple[int, float]:
    def tokenize(source: str | None) -> tuple:
        return tuple((source or "").encode().lower().split())

    counts = Counter(
        doc_words[start : start + size]
        for doc_words in map(tokenize, corpus)
        for size in range(order + 1)
        for start in range(len(doc_words) - max(size, 1) + 1)
    )

    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tokenize(text)
    return len(words), math.fsum(
        math.log10(score(words[max(end - order, 0) : end]))
        for end in range(1, len(words) + 1)
    )


def test_score_matches_hand_computed_result(spark):
    corpus = documents(spark, ["a b c", "a b d", "c a"])
    (row,) = score_documents(documents(spark, ["A b c a x"]), corpus).collect()
    assert 10**row.log10_score == pytest.approx(
        3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 9)
    )
    assert row.words_by_order == [1, 1, 2, 1]
    assert row.perplexity == pytest.approx(10 ** (-row.log10_score / 5))


def test_leave_one_out_scores_match_reference(spark, few_partitions, monkeypatch):
    monkeypatch.setattr("wardsight.llm.gram_counts.BLOCK_BYTES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 * seed, vocabulary=7) for seed in range(1, 20)),
        prose(0, 8000, 200),
    ]
    rows = [
        *enumerate(texts),
        (None, "w1 w2 w3"),
        (3, "twice the same"),
        (3, "twice the same"),
    ]
    texts = [text for _, text in rows]
    expected = [
        (doc_id, *reference_score(text, texts[:i] + texts[i + 1 :], 4))
        for i, (doc_id, text) in enumerate(rows)
    ]
    scored_df = score_documents(
        with_extra_columns(documents(spark, rows), "n_words"), order=4
    )
    assert_rows(scored_df.select("doc_id", "n_words", "log10_score"), expected)
    assert_rows(
        scored_df.filter("perplexity IS NULL").select("doc_id"), [(0,), (1,), (2,)]
    )


def test_empty_table_and_null_text(spark):
    assert score_documents(documents(spark, []), order=1).count() == 0
    assert_rows(
        score_documents(documents(spark, [None]), order=1), [(0, 0, 0.0, None, [0, 0])]
    )
