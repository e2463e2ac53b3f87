"""N-best SentencePiece encoding of full texts, and decoding of token ids back to text.

Texts aren't normalised and out-of-vocabulary characters use byte fallback, so every sequence decodes to exactly
the original text. With a BPE vocabulary, the best lattice path may differ from the result of applying the BPE merges.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsight.llm.batches import (
    Columns,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    map_batches,
    iter_slices,
    to_binary_array,
    with_computed_columns,
)
from wardsight.llm.piece_lattice import SCORE_UNIT, Lattice, PieceVocabulary

N_BEST = 3

_SPACE = ord(" ")


@lru_cache(maxsize=1)
def _pieces(model_file: str) -> PieceVocabulary:
    """Load the vocabulary, cached across all tasks on a worker."""
    return PieceVocabulary(model_file)


def _iter_segmentations(
    vocabulary: PieceVocabulary, texts: pa.Array, n_best: int
) -> Iterator[tuple[int, int, float, np.ndarray]]:
    """Yield the text index, rank, log-probability and token ids for the n best segmentations of each text."""
    data, offsets = flatten_bytes(texts)
    has_text = np.diff(offsets) > 0
    # Prepend a space so the first word is encoded like all the others.
    spans = vocabulary.stretches(
        np.insert(data, offsets[:-1][has_text], _SPACE),
        offsets + sizes_to_offsets(has_text),
    )
    lattice = Lattice(vocabulary, spans.vocabulary)
    best_paths = lattice.best_paths()
    best_ids = spans.replaced_by(best_paths).ids
    token_offsets = sizes_to_offsets(best_paths.counts[spans.ids])
    scores = spans.totals(lattice.scores[spans.ids])
    margins = lattice.margins[spans.ids]

    for text_index, (start, end) in enumerate(
        zip(spans.bounds.tolist(), spans.bounds[1:].tolist())
    ):
        if start == end:
            yield text_index, 1, 0.0, best_ids[:0]
            continue
        # The n best paths differ from the best path only in the n - 1 spans with the smallest score margins.
        n_candidates = min(max(n_best - 1, 1), end - start)
        candidate_spans = sorted(
            (
                start
                + np.argpartition(margins[start:end], n_candidates - 1)[:n_candidates]
            ).tolist()
        )
        for rank, (penalty, span_paths) in enumerate(
            islice(lattice.paths(spans.ids[candidate_spans]), n_best), 1
        ):
            parts, next_span = [], start
            for span_index, ids in zip(candidate_spans, span_paths):
                parts += [
                    best_ids[token_offsets[next_span] : token_offsets[span_index]],
                    ids,
                ]
                next_span = span_index + 1
            ids = np.concatenate(
                [*parts, best_ids[token_offsets[next_span] : token_offsets[end]]],
                dtype=np.int32,
            )
            yield text_index, rank, (scores[text_index] - penalty) * SCORE_UNIT, ids


def _decode(vocabulary: PieceVocabulary, ids: pa.ListArray) -> pa.Array:
    data, piece_offsets = flatten_bytes(vocabulary.spellings.take(ids.flatten()))
    offsets = piece_offsets[
        sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    has_leading_space = (np.diff(offsets) > 0) & (
        np.pad(data, (0, 1))[offsets[:-1]] == _SPACE
    )
    return to_binary_array(
        np.delete(data, offsets[:-1][has_leading_space]),
        offsets - sizes_to_offsets(has_leading_space),
    )


def encode_n_best(
    documents: DataFrame, model_file: str, n_best: int = N_BEST
) -> DataFrame:
    """Encode each document into up to ``n_best`` segmentations, one per output row.

    Returns only ``doc_id``, ``rank`` (1-based), ``log_probability``, ``ids`` and ``round_trip``, which is true if the
    ids decode back to the text. A text with fewer segmentations produces fewer rows; a null or empty text produces one
    row with no token ids. Ties get consecutive ranks. Rows are encoded in full and independently, without a shuffle:
    duplicate rows are preserved and ``doc_id`` may be null. The model must support byte fallback and be available at
    ``model_file`` on every executor.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary = _pieces(model_file)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            row_indices, ranks, scores, sequences = zip(
                *_iter_segmentations(vocabulary, chunk["text"], n_best)
            )
            source_rows = chunk.take(list(row_indices))
            ids = to_list_array(
                np.concatenate(sequences),
                sizes_to_offsets([len(sequence) for sequence in sequences]),
            )
            yield {
                "doc_id": source_rows["doc_id"],
                "rank": list(ranks),
                "log_probability": list(scores),
                "ids": ids,
                "round_trip": pc.equal(
                    _decode(vocabulary, ids),
                    to_binary_array(*flatten_bytes(source_rows["text"])),
                ),
            }

    input_df = documents.select("doc_id", "text")
    added_fields = StructType.fromDDL(
        "rank int, log_probability double, ids array<int>, round_trip boolean"
    )
    return map_batches(
        input_df, encode_batches, StructType([input_df.schema["doc_id"], *added_fields])
    )


def decode_ids(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, overwriting any existing column of that name.

    Control ids and nulls decode to an empty string, and invalid UTF-8 bytes become U+FFFD. An out-of-vocabulary id
    raises an error.
    """
    decoded_df = with_computed_columns(
        df,
        "ids",
        lambda ids: {"text": _decode(_pieces(model_file), ids)},
        "text binary",
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
