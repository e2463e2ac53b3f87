"""Tokenization of a slice of texts into integer arrays."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardsight.llm.batches import sizes_to_offsets, flatten_bytes, concat_ranges

# An odd number near 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bit masks that select the first 0 to 8 bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values element-wise into order-dependent 64-bit hashes."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _HASH_MULTIPLIER
    return mixed


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct pair. Inputs must be non-negative and fit in 32 bits."""
    return pd.factorize((first.astype(np.int64) << 32) | second)[0]


def count_words(texts: pa.Array) -> int:
    """Count the words across all texts, using the same word boundaries as :meth:`Words.of`."""
    data, offsets = flatten_bytes(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return int(np.count_nonzero(is_boundary[:-1] & ~is_space))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of each word, as split by :meth:`Words.of`, and each text's offsets into the hashes.

    Words are read directly from the buffer, eight bytes at a time, which is much cheaper than building a vocabulary.
    """
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b" " * 8, b""
    )
    data, offsets = flatten_bytes(padded)
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (
        np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
    )
    lengths = ends - starts
    hashes = combine_hashes(
        chunks[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"),
        lengths.view(np.uint64),
    )

    long_word_indices = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
    offsets_from_end = 8 * concat_ranges(
        np.ones_like(tail_chunk_counts), tail_chunk_counts
    )
    tail_hashes = combine_hashes(
        chunks[ends[long_word_indices].repeat(tail_chunk_counts) - offsets_from_end],
        offsets_from_end.view(np.uint64),
    )
    # Mix again so that the sum depends on the order of a word's chunks.
    np.add.at(
        hashes,
        long_word_indices.repeat(tail_chunk_counts),
        combine_hashes(tail_hashes, tail_hashes),
    )
    return (hashes >> np.uint64(32)).astype(np.uint32), np.searchsorted(starts, offsets)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        vocabulary: the distinct words.
        ids: each word's index in the vocabulary.
        bounds: each text's start offset in ``ids``, followed by the end offset of the last text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def lowered(cls, texts: pa.Array) -> "Words":
        """Lowercase ASCII letters, then split as in :meth:`of`."""
        return cls.of(pc.ascii_lower(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Build from one list of words per text, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
        empty_positions = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(ids, empty_positions),
            offsets - np.searchsorted(empty_positions, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.ids)) - self.bounds[self.owners]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def replaced_by(self, subtokens: "Words") -> "Words":
        """Replace each word with its ``subtokens``, which are given as one text per vocabulary entry."""
        sizes = subtokens.counts[self.ids]
        return Words(
            subtokens.vocabulary,
            subtokens.ids[concat_ranges(subtokens.bounds[self.ids], sizes)],
            sizes_to_offsets(sizes)[self.bounds],
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))[
            self.ids
        ]

    def gram_hashes(self, size: int) -> np.ndarray:
        """Return a 63-bit hash of the ``size``-word n-gram ending at each word, truncated at the start of a text."""
        ngram_hashes = self._hashes
        text_starts = self.bounds[:-1][self.counts > 0]
        for _ in range(size - 1):
            ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), self._hashes)
            ngram_hashes[text_starts] = self._hashes[text_starts]
        return (ngram_hashes >> np.uint64(1)).view(np.int64)
