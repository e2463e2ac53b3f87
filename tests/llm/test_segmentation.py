from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import assert_rows, make_df, sample_data_dir
from wardsight.llm import queries
from wardsight.llm.piece_lattice import SCORE_UNIT, PieceVocabulary
from wardsight.llm.segmentation import decode_ids, encode_n_best
from wardsight.llm.token_ids import get_tokenizer_path

TEXTS = [
    *EDGE_CASE_TEXTS,
    "1",
    " two  spaces ",
    "a▁b <s>",
    "The unbelievably quick brown fox.\nПривет, мир!",
    prose(0, 300),
]


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path("piece_bpe_32k.model")


def reference_n_best_scores(
    text: str, scores: dict[bytes, int], n_best: int
) -> list[int]:
    """Compute the n-best segmentation scores by dynamic programming over every prefix of the full text."""
    text, fallback_score = f" {text}" if text else "", min(scores.values())
    best_scores = [[0]]
    for end in range(1, len(text) + 1):
        edge_scores = {
            start: scores.get(text[start:end].encode())
            for start in range(max(end - 20, 0), end)
        }
        edge_scores[end - 1] = edge_scores[end - 1] or fallback_score * len(
            text[end - 1].encode()
        )
        candidates = [
            prefix_score + score
            for start, score in edge_scores.items()
            if score
            for prefix_score in best_scores[start]
        ]
        best_scores.append(sorted(candidates, reverse=True)[:n_best])
    return best_scores[-1]


@pytest.mark.parametrize("n_best", [1, 7])
def test_n_best_segmentations_match_reference_and_round_trip(spark, model_file, n_best):
    vocab = PieceVocabulary(model_file)
    model = SentencePieceProcessor(model_file=model_file)
    pieces = enumerate(vocab.spellings.to_pylist())
    scores = {
        piece: vocab.scores[piece_id]
        for piece_id, piece in pieces
        if piece and not model.is_byte(piece_id)
    }
    encoded_df = encode_n_best(
        with_extra_columns(documents(spark, TEXTS), "ids", "rank"), model_file, n_best
    )
    rows_by_doc = defaultdict(list)
    for row in decode_ids(encoded_df, model_file).orderBy("rank").collect():
        rows_by_doc[row.doc_id].append(row)
    for doc_id, text in enumerate(TEXTS):
        rows = rows_by_doc[doc_id]
        assert [vocab.scores[row.ids].sum() for row in rows] == reference_n_best_scores(
            text, scores, n_best
        )
        assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
        assert len({tuple(row.ids) for row in rows}) == len(rows)
        for row in rows:
            assert row.log_probability == pytest.approx(
                vocab.scores[row.ids].sum() * SCORE_UNIT
            )
            assert row.round_trip and row.text == model.decode(row.ids) == (text or "")


def test_decodes_ids_from_sentencepiece_encoder(spark, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    text = "Hello  wörld\n🙂"
    lead_byte_id = model.piece_to_id("<0xC3>")
    rows = [
        ([model.bos_id(), *model.encode(text)], "old"),
        (None, None),
        ([], None),
        ([lead_byte_id, None], None),
    ]
    decoded_df = decode_ids(
        make_df(spark, rows, "ids array<int>, text string"), model_file
    )
    assert_rows(decoded_df.select("text"), [(text,), ("",), ("",), ("\ufffd",)])


def test_duplicate_rows_long_texts_and_empty_tables(spark, model_file):
    encoded_df = encode_n_best(
        documents(spark, [(None, "hello"), (None, "hello"), (1, prose(1, 400_000))]),
        model_file,
        2,
    )
    expected = [(doc_id, rank, True) for doc_id in (None, None, 1) for rank in (1, 2)]
    assert_rows(encoded_df.select("doc_id", "rank", "round_trip"), expected)
    assert encode_n_best(documents(spark, []), model_file).count() == 0


def test_query_on_sample_documents(spark):
    encoded_df = queries.best_segmentations(spark, sample_data_dir("sf0.001"))
    row_count, doc_count, all_round_trip = encoded_df.agg(
        F.count("*"), F.count_distinct("doc_id"), F.every("round_trip")
    ).first()
    assert all_round_trip and row_count == 3 * doc_count
