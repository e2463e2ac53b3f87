"""Find long repeated substrings within a single task using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built by breadth-first backward search, following Beller, Gog, Ohlebusch
and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from wardsight.llm.batches import concat_ranges, run_start_mask

# Two ranks and a position have to fit into one sort key.
MAX_SYMBOLS = 2**21


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"Expected at most {MAX_SYMBOLS} symbols, not {size}.")
    index_bits = (size - 1).bit_length()
    symbol_bits = int(symbols.max() + 1).bit_length()
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]

    positions = np.arange(size)
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int32)
    while len(positions):
        packed = keys << index_bits | suffixes
        packed.sort()
        suffixes = packed & (2**index_bits - 1)
        is_group_start = run_start_mask(packed >> index_bits)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(
            positions * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group_ranks[tied] << index_bits | ranks[suffixes + prefix_length]
        prefix_length *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return suffix_array


class BackwardSearch:
    """Backward search over a run-length encoded BWT. Each pattern is represented by its suffix array interval."""

    def __init__(self, bwt: np.ndarray):
        size, is_run_start = len(bwt), run_start_mask(bwt)
        self._run_of = np.cumsum(is_run_start) - 1
        self._tops = np.flatnonzero(is_run_start)
        self._ends = np.append(self._tops[1:], size)
        symbol_order = np.argsort(bwt[self._tops], kind="stable")
        run_starts = self._tops[symbol_order]
        run_ends = self._ends[symbol_order]
        is_first_run = run_start_mask(bwt[run_starts])
        # For each run, store its LF-mapping offset and the nearest rows above and below with the same symbol.
        self._shift, self._above, self._below = np.empty((3, len(run_starts)), np.int64)
        self._shift[symbol_order] = np.cumsum(run_ends - run_starts) - run_ends
        self._above[symbol_order] = np.where(is_first_run, -1, np.roll(run_ends, 1) - 1)
        self._below[symbol_order] = np.where(
            np.roll(is_first_run, -1), size, np.roll(run_starts, -1)
        )

    def extensions(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals of all one-symbol left extensions of the given disjoint intervals.

        Intervals are scanned run by run, since the BWT of repetitive text has few runs. A symbol's first run gives
        the start of its extension, and its last run gives the end.
        """
        first_runs = self._run_of[lows]
        end_runs = self._run_of[highs - 1] + 1
        run_counts = end_runs - first_runs
        runs = (end_runs - run_counts.cumsum()).repeat(run_counts)
        runs += np.arange(len(runs))
        lows = lows.repeat(run_counts)
        highs = highs.repeat(run_counts)
        shifts = self._shift[runs]
        starts = (np.maximum(self._tops[runs], lows) + shifts).compress(
            self._above[runs] < lows
        )
        ends = (np.minimum(self._ends[runs], highs) + shifts).compress(
            self._below[runs] >= highs
        )
        starts.sort()
        ends.sort()
        return starts, ends


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Level ``n`` extends the intervals of all patterns of length ``n``. An interval end first reached at that level
    has an LCP of ``n``. Entries still unset after ``max_lcp`` levels keep the cap, as they need no exact value.
    """
    search, size = BackwardSearch(bwt), len(bwt)
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    lows, highs = np.array([0]), np.array([size])
    for length in range(max_lcp):
        lows, highs = search.extensions(lows, highs)
        is_unvisited = lcp[highs] == max_lcp
        lows = lows[is_unvisited]
        highs = highs[is_unvisited]
        if not len(highs):
            break
        lcp[highs] = length
    return lcp[:size]


def find_repeats(
    data: np.ndarray,
    offsets: np.ndarray,
    min_length: int,
    copy_counts: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string indices, starts and ends of spans covering all repeats of at least ``min_length`` symbols.

    Spans may overlap. Symbols must be unsigned integers. ``copy_counts`` gives the number of occurrences of each
    string, so the suffixes of a duplicated string count as repeated.
    """
    n_strings = len(offsets) - 1
    alphabet, data = (
        (range(256), data)
        if data.itemsize == 1
        else np.unique(data, return_inverse=True)
    )
    # Terminate each string with a unique sentinel so that matches cannot cross string boundaries.
    symbols = np.insert(
        data.astype(np.min_scalar_type(n_strings + len(alphabet))) + n_strings,
        offsets[1:],
        np.arange(n_strings),
    )
    suffix_array = build_suffix_array(symbols)
    matches_previous = (
        build_lcp_array(symbols[suffix_array - 1], min_length) == min_length
    )
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffix_array[matches_previous | np.roll(matches_previous, -1)]] = True
    string_starts = offsets[:-1] + np.arange(n_strings)
    window_counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
    is_repeated[concat_ranges(string_starts, window_counts * (copy_counts > 1))] = True
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_ids = np.searchsorted(string_starts, starts, "right") - 1
    return (
        string_ids,
        starts - string_starts[string_ids],
        ends - string_starts[string_ids] + min_length - 1,
    )
