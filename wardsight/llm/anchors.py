"""Split byte strings into overlapping segments so that identical windows fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash over its fixed-length substrings, which depends only on the
window's contents. Consecutive windows usually share that substring and are merged into one segment.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardsight.llm.batches import run_start_mask

_WINDOWS_PER_PASS = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)

# The base of the rolling hash: a large odd number.
_HASH_BASE = 0x9E3779B97F4A7C15


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


@dataclass(frozen=True)
class AnchorScheme:
    """Minimizer scheme for windows of ``window`` bytes, each with ``choices`` candidate anchor positions.

    Fewer candidate positions mean longer anchor substrings.
    """

    window: int
    choices: int

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        size = _WINDOWS_PER_PASS + self.window
        return [
            np.cumprod(np.full(size, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        ]

    def _changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and anchors of windows whose anchor position differs from the previous window's."""
        anchor_len = self.window - self.choices + 1
        powers, inverse_powers = self._powers
        results = [np.zeros((3, 0), np.int64)]
        for offset in range(0, len(data) - self.window + 1, _WINDOWS_PER_PASS):
            chunk = data[offset : offset + _WINDOWS_PER_PASS + self.window - 1]
            sums = np.cumulative_sum(
                chunk * powers[1 : len(chunk) + 1], include_initial=True
            )
            hashes = (sums[anchor_len:] - sums[:-anchor_len]) * inverse_powers[
                : len(sums) - anchor_len
            ]
            packed_keys = hashes & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _sliding_minimum(packed_keys, self.choices)
            window_starts = np.flatnonzero(run_start_mask(minimizers))
            positions = (minimizers[window_starts] & _POSITION_MASK).view(np.int64)
            results.append(
                np.stack(
                    [
                        offset + window_starts,
                        offset + positions,
                        hashes[positions].view(np.int64),
                    ]
                )
            )
        window_starts, positions, anchors = np.concatenate(results, axis=1)
        return (
            window_starts[run_start_mask(positions)],
            anchors[run_start_mask(positions)],
        )

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Segment the strings delimited by ``offsets``.

        Returns arrays of each segment's string index, start and end offsets in ``data``, and anchor.
        """
        changes, anchors = self._changes(data)
        boundaries = np.insert(changes, np.searchsorted(changes, offsets), offsets)
        boundaries = boundaries[run_start_mask(boundaries)]
        string_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        starts = boundaries[:-1]
        ends = np.minimum(boundaries[1:] - 1 + self.window, offsets[string_ids + 1])
        valid = ends - starts >= self.window
        return (
            string_ids[valid],
            starts[valid],
            ends[valid],
            anchors[np.searchsorted(changes, starts[valid], "right") - 1],
        )
