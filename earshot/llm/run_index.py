"""A run-length compressed Burrows-Wheeler transform (BWT) with the suffix array sampled at both ends of each run.

Implements the r-index of Gagie, Navarro and Prezza (2018), with single-pass streaming matching statistics following
Boucher et al. (2021). Queries are vectorized: each NumPy step advances all of them by one byte.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from earshot.llm.ragged import (
    RaggedArray,
    lengths_to_bounds,
    flag_run_starts,
    expand_spans,
)

# Byte values are offset to reserve two sentinels that never occur in a query: end of text and row separator.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _PACKED_SYMBOLS = 9, 7

# Long queries are split into vector lanes of this many positions.
_LANE_BYTES = 512


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a zero sentinel and contain no other zeros."""
    size = len(text)
    padded = np.append(text, np.zeros(_PACKED_SYMBOLS, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(_PACKED_SYMBOLS):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    prefix_length = _PACKED_SYMBOLS
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[order]]
        is_run_start = flag_run_starts(keys[order])
        ranks[suffix_array[tied]] = tied[is_run_start][is_run_start.cumsum() - 1]
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            ranks[suffix_array[tied]] * size + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


class RunIndex:
    """An r-index over rows of bytes that finds matches of up to ``max_match_length`` bytes. Matches never cross rows.

    Stores the text plus five integers per BWT run, with runs sorted by symbol and then by position. The full suffix
    array is discarded after sampling.
    """

    def __init__(self, rows: RaggedArray, max_match_length: int):
        separated = np.insert(
            rows.values.astype(np.uint16) + _FIRST_BYTE, rows.bounds[1:], _SEPARATOR
        )
        text = np.append(separated, np.uint16(_END))
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        starts = np.flatnonzero(flag_run_starts(bwt))
        symbol_order = np.argsort(bwt[starts], kind="stable")
        starts, lengths = (
            starts[symbol_order],
            np.diff(starts, append=len(text))[symbol_order],
        )

        self.size = len(text)
        self.longest = max_match_length
        self.run_keys = bwt[starts].astype(np.int64) * self.size + starts
        self.run_lengths = lengths
        self.run_targets = lengths_to_bounds(lengths)[:-1]
        self.first_samples = suffix_array[starts]
        self.last_samples = suffix_array[starts + lengths - 1]
        self.prefixes = sliding_window_view(
            np.append(text, np.zeros(max_match_length, np.uint16)), max_match_length
        )

    def matching_statistics(self, queries: RaggedArray) -> np.ndarray:
        """Return the length of the longest match starting at each byte of each query, capped at ``self.longest``."""
        lane_counts = -(-queries.lengths // _LANE_BYTES)
        lane_indices = expand_spans(np.zeros_like(lane_counts), lane_counts)
        starts = (
            np.repeat(queries.bounds[:-1], lane_counts) + lane_indices * _LANE_BYTES
        )
        ends = np.minimum(
            starts + _LANE_BYTES + self.longest - 1,
            np.repeat(queries.bounds[1:], lane_counts),
        )
        # Sort lanes by descending length so that the active lanes always form a prefix.
        order = np.argsort(starts - ends)
        ends, lane_lengths = ends[order], (ends - starts)[order]
        active_counts = np.searchsorted(
            -lane_lengths, -np.arange(lane_lengths.max(initial=0))
        )

        statistics = np.zeros(len(queries.values), np.int32)
        bwt_rows = np.zeros_like(ends)
        positions = np.full_like(ends, self.size - 1)
        lengths = np.zeros_like(ends)
        for step, num_active in enumerate(active_counts, 1):
            query_positions = ends[:num_active] - step
            symbols = queries.values[query_positions].astype(np.int64) + _FIRST_BYTE
            bwt_rows, positions, lengths = self._prepend(
                symbols,
                bwt_rows[:num_active],
                positions[:num_active],
                lengths[:num_active],
            )
            statistics[query_positions] = np.maximum(
                statistics[query_positions], lengths
            )
        return statistics

    def _prepend(
        self,
        symbols: np.ndarray,
        bwt_rows: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each match one symbol to the left. A match is a BWT row, its suffix's text position and a length.

        If the row's BWT symbol differs from the query symbol, the match jumps to the nearest row above or below with
        that symbol and is truncated to the longest common prefix (LCP) of the two suffixes. That row is at a run
        boundary, so its text position is among the suffix array samples.
        """
        keys = symbols * self.size + bwt_rows
        runs = np.searchsorted(self.run_keys, keys, "right") - 1
        offsets = keys - self.run_keys[runs]
        mismatches = np.flatnonzero(offsets >= self.run_lengths[runs])

        prev_runs = runs[mismatches]
        next_runs = np.minimum(prev_runs + 1, len(self.run_keys) - 1)
        prev_lcp = self._common(
            symbols[mismatches], positions[mismatches], prev_runs, self.last_samples
        )
        next_lcp = self._common(
            symbols[mismatches], positions[mismatches], next_runs, self.first_samples
        )
        use_prev = prev_lcp >= np.where(next_runs > prev_runs, next_lcp, -1)
        runs[mismatches] = np.where(use_prev, prev_runs, next_runs)
        offsets[mismatches] = np.where(use_prev, self.run_lengths[prev_runs] - 1, 0)
        positions[mismatches] = np.where(
            use_prev, self.last_samples[prev_runs], self.first_samples[next_runs]
        )
        lengths[mismatches] = np.minimum(
            lengths[mismatches], np.where(use_prev, prev_lcp, next_lcp)
        )
        return (
            self.run_targets[runs] + offsets,
            (positions - 1) % self.size,
            np.minimum(lengths + 1, self.longest),
        )

    def _common(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        runs: np.ndarray,
        samples: np.ndarray,
    ) -> np.ndarray:
        """Return the LCP length of the suffixes at each position and its run's sample, or -1 if the run's symbol differs."""
        is_mismatch = self.prefixes[positions] != self.prefixes[samples[runs]]
        is_mismatch[:, -1] = True
        return np.where(
            self.run_keys[runs] // self.size == symbols, is_mismatch.argmax(axis=1), -1
        )
