"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardsight.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
    to_binary_array,
    with_computed_columns,
)
from wardsight.llm.words import Words

ID_TYPE = np.dtype("<u4")

_CACHE_MAX_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2048
_SEPARATOR = " ^ "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration.

    Attributes:
        file: path to the tokenizer's JSON file, which must exist on every executor.
        end_id: the end-of-document token id, appended to each document.
        by_word: whether the tokenizer drops whitespace and encodes each word independently. If so, each distinct word
            is encoded only once, which gives the same ids several times faster.
    """

    file: str
    end_id: int
    by_word: bool = False


class _CachingEncoder:
    """Tokenizer that caches ids in compact arrays for the first words it sees, which include the common ones."""

    def __init__(self, file: str):
        # Spark already runs a task on every core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._encode(_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, ID_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like :meth:`by_text`, but in one tokenizer call unless the separator id also occurs inside a word."""
        ids = self._encode(_SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""]))
        separator_indices = np.flatnonzero(np.isin(ids, self._separator))
        if len(self._separator) != 1 or len(separator_indices) != len(words):
            return self.by_text(words)
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word using the cache. Return the concatenated ids and the token count per text."""
        words = Words.of(texts)
        vocabulary_indices = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocabulary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocabulary_indices.is_valid()
        ).to_numpy()
        new_words = words.vocabulary.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        encoded_chunks = [
            self._encode_words(new_words[word_slice])
            for word_slice in iter_slices(new_words, _BYTES_PER_CALL)
        ]
        ids = np.concatenate(
            [self._ids, *(chunk_ids for chunk_ids, _ in encoded_chunks)]
        )
        new_offsets = np.cumsum(
            np.concatenate(
                [
                    self._bounds[-1:],
                    *(token_counts for _, token_counts in encoded_chunks),
                ]
            )
        )
        offsets = np.concatenate([self._bounds[:-1], new_offsets])
        if (
            self._words.nbytes + new_words.nbytes + ids.nbytes + offsets.nbytes
            <= _CACHE_MAX_BYTES
        ):
            self._words, self._ids, self._bounds = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                offsets,
            )

        token_counts = (offsets[cache_indices + 1] - offsets[cache_indices])[words.ids]
        return ids[
            concat_ranges(offsets[cache_indices][words.ids], token_counts)
        ], words.totals(token_counts)

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text as a whole. Return the concatenated ids and the token count per text."""
        sequences = [self._encode(text or "") for text in texts.to_pylist()]
        return np.concatenate(sequences), np.array([len(ids) for ids in sequences])


@lru_cache(maxsize=1)
def _get_encoder(file: str) -> _CachingEncoder:
    """Return the encoder, cached across all tasks on a worker."""
    return _CachingEncoder(file)


def with_token_ids(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``: the full text's token ids plus the end id, as little-endian uint32. Null is treated as empty."""

    def encode(texts: pa.Array) -> dict:
        encoder = _get_encoder(vocabulary.file)
        ids, token_counts = (
            encoder.by_word(texts) if vocabulary.by_word else encoder.by_text(texts)
        )
        terminated_ids = np.insert(ids, np.cumsum(token_counts), vocabulary.end_id)
        return {
            "ids": to_binary_array(terminated_ids, sizes_to_offsets(token_counts + 1))
        }

    return with_computed_columns(
        documents, F.make_valid_utf8("text"), encode, "ids binary"
    )
