import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_rows, make_df, sample_data_dir, read_parquet_rows
from wardsight.llm import queries
from wardsight.llm.packing import TournamentTree, assemble_sequences, pack_documents
from wardsight.llm.tables import get_packing_vocabulary
from wardsight.llm.token_ids import Vocabulary, get_tokenizer_path


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def expected_chunks(
    rows: list[tuple], vocabulary: Vocabulary, chunk_size: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary.file)
    return [
        (
            doc_id,
            len(ids),
            start,
            len(ids[start : start + chunk_size]),
            as_bytes(ids[start : start + chunk_size]),
        )
        for doc_id, text in rows
        for ids in [
            tokenizer.encode(text or "", add_special_tokens=False).ids
            + [vocabulary.end_id]
        ]
        for start in range(0, len(ids), chunk_size)
    ]


def sequence_lengths(chunks_df) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in (
        chunks_df.select("sequence_id", "offset", "length").orderBy("offset").collect()
    ):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@given(st.lists(st.integers(1, 10), max_size=80))
def test_tournament_tree_matches_first_fit(sizes):
    tree, bins = TournamentTree(10), [0] * len(sizes)
    for size in sizes:
        bin_index = next(i for i, used in enumerate(bins) if used + size <= 10)
        assert tree.place(size) == (bin_index, bins[bin_index])
        bins[bin_index] += size


@pytest.mark.parametrize("by_word", [True, False])
def test_preserves_all_token_ids_for_edge_case_rows(spark, few_partitions, by_word):
    vocabulary = (
        get_packing_vocabulary()
        if by_word
        else Vocabulary(get_tokenizer_path("byte_bpe_50k.json"), 50256)
    )
    edge_case_text = "It's ΟΔΟΣ İ \u0301x \u00a0 \u2003 a<|endoftext|>b 'll 12\x1c3"
    texts = [
        *EDGE_CASE_TEXTS,
        edge_case_text,
        prose(0, 20_000),
        *(prose(seed, seed % 17) for seed in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "again"), (5, "again")]
    chunks_df = pack_documents(
        with_extra_columns(documents(spark, rows), "ids", "offset"),
        vocabulary,
        64,
        group_bytes=20_000,
    )
    assert_rows(
        chunks_df.select("doc_id", "doc_tokens", "start", "length", "ids"),
        expected_chunks(rows, vocabulary, 64),
    )
    assert max(sequence_lengths(chunks_df)) == 64


def test_packs_longest_chunks_first(spark):
    docs = documents(
        spark, ["a " * (num_tokens - 1) for num_tokens in (2, 3, 4, 8, 7, 6)]
    )
    chunks_df = pack_documents(docs, get_packing_vocabulary(), 10).select(
        "length", "sequence_id", "offset"
    )
    assert_rows(
        chunks_df, [(8, 0, 0), (7, 1, 0), (6, 2, 0), (4, 2, 6), (3, 1, 7), (2, 0, 8)]
    )
    assert pack_documents(docs.limit(0), get_packing_vocabulary()).count() == 0


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (0, 2, 1, as_bytes([7])),
        (0, 0, 2, as_bytes([5, 6])),
        (1, 0, 4, as_bytes([1, 2, 3, 4])),
    ]
    chunks_df = make_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [
        (0, as_bytes([5, 6, 7, 300, 300]), [0, 2], 3),
        (1, as_bytes([1, 2, 3, 4]), [0], 4),
    ]
    assert_rows(assemble_sequences(chunks_df, pad_id=300, sequence_length=5), expected)


def test_query_packs_sample_documents_efficiently(spark):
    sf_dir = sample_data_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(f"{sf_dir}/documents.parquet")
    ]
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1]))
        for chunk in expected_chunks(rows, get_packing_vocabulary(), 4096)
    ]
    chunks_df = queries.packed_pieces(spark, sf_dir)
    assert_rows(
        chunks_df.select("doc_id", "doc_tokens", "start", "length", "ids_crc32"),
        expected,
    )
    lengths = sequence_lengths(chunks_df)
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.99 * 4096
