import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, sample_data_dir, read_parquet_rows
from wardsight.llm import queries, repeated_spans
from wardsight.llm.anchors import AnchorScheme
from wardsight.llm.batches import flatten_bytes
from wardsight.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeats,
    build_suffix_array,
)
from wardsight.llm.repeated_spans import remove_repeated_spans
from wardsight.llm.words import hash_words

STRINGS = st.lists(st.text("ab", max_size=40).map(str.encode), min_size=1, max_size=6)


def reference_byte_spans(
    strings: list[bytes | tuple], min_length: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        data[start : start + min_length]
        for data in strings
        for start in range(len(data) - min_length + 1)
    )
    result = []
    for data in strings:
        covered = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                covered[start : start + min_length] = b"x" * min_length
        result.append([match.span() for match in re.finditer(b"x+", covered)])
    return result


def reference_word_spans(
    strings: list[bytes], min_length: int
) -> list[list[tuple[int, int]]]:
    return reference_byte_spans([tuple(data.split()) for data in strings], min_length)


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def assert_matches_reference(df, min_length: int) -> None:
    rows = remove_repeated_spans(df, min_length).collect()
    strings = [(row.text or "").encode() for row in rows]
    assert len(rows) == df.count()
    for row, data, spans in zip(
        rows, strings, reference_byte_spans(strings, min_length)
    ):
        assert [tuple(span) for span in row.repeated_spans] == spans
        assert row.kept_bytes == remove_spans(data, spans)


def test_suffix_and_lcp_arrays_for_known_input():
    symbols = np.frombuffer(b"banana\0", np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == [6, 5, 3, 1, 0, 4, 2]
    assert build_lcp_array(symbols[suffix_array - 1], 9).tolist() == [
        0,
        0,
        1,
        3,
        0,
        0,
        2,
    ]
    assert build_lcp_array(symbols[suffix_array - 1], 2).tolist() == [
        0,
        0,
        1,
        2,
        0,
        0,
        2,
    ]


@given(
    st.lists(
        st.none() | st.text("aaabé\0\x08\x0e\xa0 \t\n\x0b\x0c\r", max_size=60),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_word_hashes_are_position_independent(texts):
    words = [(text or "").encode().split() for text in texts]
    hashes, offsets = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert np.diff(offsets).tolist() == [len(doc_words) for doc_words in words]
    assert hashes.tolist() == [
        hash_words(pa.array([word]))[0].item()
        for doc_words in words
        for word in doc_words
    ]


def test_word_hash_depends_on_all_bytes_and_their_order():
    words = {
        b"\0" * before + b"b" + b"\0" * after
        for before in range(30)
        for after in range(30)
    }
    words |= {
        b"".join(parts)
        for parts in permutations([b"a" * 8, b"b" * 8, b"c" * 8, b"d" * 8])
    }
    assert len(set(hash_words(pa.array(words))[0])) == len(words)


@given(STRINGS, st.integers(1, 9))
@settings(deadline=None, max_examples=300)
def test_find_repeats_matches_brute_force(strings, min_length):
    covered = [bytearray(len(data)) for data in strings]
    for index, start, end in zip(
        *find_repeats(*flatten_bytes(pa.array(strings)), min_length)
    ):
        covered[index][start:end] = b"x" * (end - start)
    actual = [[match.span() for match in re.finditer(b"x+", mask)] for mask in covered]
    assert actual == reference_byte_spans(strings, min_length)


@given(
    st.dictionaries(
        st.text("ab", max_size=40).map(str.encode), st.integers(1, 3), min_size=1
    ),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=300)
def test_copy_counts_are_equivalent_to_explicit_duplicates(copy_counts, min_length):
    strings = list(copy_counts)
    covered = [bytearray(len(data)) for data in copy_counts]
    for index, start, end in zip(
        *find_repeats(
            *flatten_bytes(pa.array(strings)),
            min_length,
            np.array([*copy_counts.values()]),
        )
    ):
        covered[index][start:end] = b"x" * (end - start)
    actual = [[match.span() for match in re.finditer(b"x+", mask)] for mask in covered]
    duplicates = [data for data in strings for _ in range(copy_counts[data] - 1)]
    assert (
        actual == reference_byte_spans(strings + duplicates, min_length)[: len(strings)]
    )


@pytest.mark.parametrize("choices", [1, 5, 30])
def test_each_window_is_in_one_segment_with_content_defined_anchor(choices):
    strings = [
        prose(seed % 3, 300 * seed, vocabulary=2).encode() for seed in range(14)
    ] + [b"", b"a" * 200]
    data, offsets = flatten_bytes(pa.array(strings))
    anchors, starts = {}, []
    for _, start, end, anchor in zip(
        *AnchorScheme(40, choices).segments(data, offsets)
    ):
        for pos in range(start, end - 39):
            assert anchors.setdefault(data[pos : pos + 40].tobytes(), anchor) == anchor
            starts.append(pos)
    assert starts == [
        pos
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for pos in range(doc_start, doc_end - 39)
    ]


def test_edge_case_rows_and_length_threshold_boundary(spark, few_partitions):
    exact = prose(1, 100)[:400]
    short = prose(2, 100)[:399]
    split = prose(3, 100)[:400]
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{exact}>",
        f"[{exact}]",
        f"<{short}>",
        f"[{short}]",
        split[:200],
        split[200:],
        split,
    ]
    texts += [
        prose(4, 40_000) + exact,
        f"{prose(5, 90)} | {prose(5, 90)}",
        "y" * 400,
        "z" * 401,
    ]
    duplicate_id_rows = [
        (None, prose(6, 200)),
        (None, prose(7, 200)),
        (50, prose(8, 200)),
        (50, prose(8, 200)),
        (50, "other"),
    ]
    assert_matches_reference(
        with_extra_columns(
            documents(spark, [*texts, *duplicate_id_rows]),
            "repeated_spans",
            "KEPT_BYTES",
        ),
        400,
    )


def test_skewed_anchors_are_split_without_losing_spans(spark, monkeypatch):
    monkeypatch.setattr("wardsight.llm.repeated_spans.MAX_ANCHOR_BYTES", 300)
    monkeypatch.setattr("wardsight.llm.repeated_spans.TRANSFORM_BYTES", 1000)
    passage = prose(0, 30)
    texts = [
        f"{prose(seed, 9, 3)} {passage[: 20 + seed]} {prose(-seed, 9, 3)}"
        for seed in range(1, 120)
    ]
    assert_matches_reference(
        documents(
            spark,
            [
                *texts,
                *(replace_random_words(passage, seed, 2) for seed in range(40)),
                *[passage] * 60,
            ],
        ),
        60,
    )


def test_suffix_sort_runs_only_for_anchors_with_multiple_distinct_segments(
    spark, monkeypatch
):
    original_transform = repeated_spans._transformed
    captured_segments = []

    def spy_transform(segments_df, *args):
        captured_segments.extend(bytes(row.bytes) for row in segments_df.collect())
        return original_transform(segments_df, *args)

    monkeypatch.setattr(repeated_spans, "_transformed", spy_transform)
    exact_duplicate = prose(0, 500)
    near_duplicate = prose(1, 500)
    assert_matches_reference(
        documents(
            spark,
            [
                exact_duplicate,
                exact_duplicate,
                near_duplicate,
                near_duplicate,
                replace_random_words(near_duplicate, 0, 3),
            ],
        ),
        400,
    )
    assert any(segment in near_duplicate.encode() for segment in captured_segments)
    assert not any(segment in exact_duplicate.encode() for segment in captured_segments)


def test_kept_text_has_no_partial_utf8_characters(spark):
    texts = ["1ä-shared-é2", "3Ĥ-shared-è4", None]
    rows = remove_repeated_spans(documents(spark, texts), 8).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == ["12", "34", None]
    assert rows[0].kept_bytes == b"1\xc3\xa92"


def test_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_query_on_sample_documents(spark):
    data_dir = sample_data_dir("sf0.001")
    rows = read_parquet_rows(f"{data_dir}/documents.parquet")
    strings = [row["text"].encode() for row in rows]
    expected = [
        (
            row["doc_id"],
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, data, spans in zip(rows, strings, reference_byte_spans(strings, 400))
        for kept_bytes in [remove_spans(data, spans)]
    ]
    passage_stats = [
        (len(spans), sum(end - start for start, end in spans))
        for spans in reference_word_spans(strings, 51)
    ]
    expected = [
        byte_stats + word_stats
        for byte_stats, word_stats in zip(expected, passage_stats, strict=True)
    ]
    assert_rows(queries.repeated_passages(spark, data_dir), expected)


def test_query_reports_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    passage = f"{prose(0, 50)} né"
    short_passage = prose(1, 50)
    assert len(passage.encode()) < 400
    texts = [
        f"a {passage} b",
        passage.replace(" ", "\n"),
        f"c {short_passage} d",
        f"e {short_passage} f",
        "",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            len(data),
            0,
            0,
            hashlib.sha256(data).hexdigest(),
            passage_count,
            51 * passage_count,
        )
        for doc_id, (text, passage_count) in enumerate(zip(texts, [1, 1, 0, 0, 0, 0]))
        for data in [(text or "").encode()]
    ]
    assert_rows(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_word_spans_match_brute_force_on_edge_cases_and_skewed_anchors(
    spark, few_partitions, monkeypatch
):
    monkeypatch.setattr("wardsight.llm.repeated_spans.MAX_ANCHOR_BYTES", 1000)
    passage = prose(0, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(passage, seed, 2) for seed in range(60)),
        "la " * 13,
        "le " * 12,
    ]
    duplicate_id_rows = [
        (None, prose(1, 20)),
        (None, prose(2, 20)),
        (500, prose(3, 12)),
        (500, prose(3, 12)),
    ]
    df = with_extra_columns(
        documents(spark, [*texts, *duplicate_id_rows]), "repeated_words"
    )
    rows = remove_repeated_spans(df, mark_words=12).collect()
    assert len(rows) == len(texts) + len(duplicate_id_rows)
    expected = reference_word_spans([(row.text or "").encode() for row in rows], 12)
    assert [[tuple(span) for span in row.repeated_words] for row in rows] == expected


def test_kept_text_drops_only_characters_overlapping_a_span(spark):
    passage = "a passage that comes again"
    # Each emoji pair shares its leading or trailing UTF-8 bytes, so the span partially overlaps them.
    texts = [
        f"\ufffda\ufffd{passage}\ufffdb\ufffd",
        f"c😀{passage}🙂d",
        f"e🙀{passage}🙃f",
    ]
    result_df = remove_repeated_spans(documents(spark, texts), 20).select(
        "doc_id", "kept_text"
    )
    assert_rows(result_df, [(0, "\ufffda\ufffd\ufffdb\ufffd"), (1, "cd"), (2, "ef")])
