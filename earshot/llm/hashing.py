"""Vectorized hashing of array rows and sliding windows."""

from collections.abc import Callable

import numpy as np

from earshot.llm.ragged import RaggedArray, lengths_to_bounds, expand_spans

# The multipliers of the SplitMix64 generator.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    mixed = left * _MULTIPLIERS[0]
    mixed ^= mixed >> 29
    mixed += right
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 32
    return mixed


def hash_rows(rows: RaggedArray, n_hashes: int) -> list[np.ndarray]:
    """Return ``n_hashes`` independent 64-bit hashes per row of bytes. Rows must not be empty or end in a zero byte.

    A row's hash is the sum of the hashes of its 8-byte chunks, each mixed with its index in the row.
    """
    chunk_counts = (rows.lengths + 7) >> 3
    chunk_indices = expand_spans(np.zeros_like(chunk_counts), chunk_counts)
    bounds = lengths_to_bounds(chunk_counts)
    strided_view = np.ndarray(
        len(rows.values),
        "<u8",
        np.append(rows.values, np.zeros(8, np.uint8)),
        strides=1,
    )
    chunks = strided_view[np.repeat(rows.bounds[:-1], chunk_counts) + 8 * chunk_indices]
    padding_bits = (-8 * rows.lengths & 63).astype(np.uint64)
    chunks[bounds[1:] - 1] &= ~np.uint64(0) >> padding_bits
    seeds = (
        chunk_indices.view(np.uint64) * n_hashes + hash_index + 1
        for hash_index in range(n_hashes)
    )
    return [
        np.diff(
            mix(mix(chunks, seed), chunks).cumsum()[bounds[1:] - 1],
            prepend=np.uint64(0),
        )
        for seed in seeds
    ]


def reduce_sliding_windows(
    values: np.ndarray, length: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by combining the results for its two halves, which may overlap.

    Use :func:`mix` for a hash of each window, or ``np.minimum`` for a rolling minimum.
    """
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width += step
    return values
