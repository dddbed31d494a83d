"""Ragged arrays: variable-length rows stored in flat NumPy arrays for vectorized processing of text batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets: the start of each row, followed by the end of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated positions of all ``[start, end)`` spans."""
    bounds = lengths_to_bounds(ends - starts)
    positions = np.repeat(starts - bounds[:-1], ends - starts)
    positions += np.arange(bounds[-1])
    return positions


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and every element that differs from its predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that are adjacent or overlapping and have the same ``group_keys``.

    Return the index of the first input span in each merged span, and the end of each merged span.
    Spans from different groups must not overlap.
    """
    is_merged_start = flag_run_starts(*group_keys)
    is_merged_start[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
    first_indices = np.flatnonzero(is_merged_start)
    return first_indices, np.maximum.reduceat(ends, first_indices)


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any span. Spans may overlap."""
    coverage_deltas = np.zeros(size + 1, np.int32)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(coverage_deltas, ends, -1)
    return np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0


def iter_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        if not len(texts):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build rows from an Arrow array of numeric lists. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)
        )

    @classmethod
    def of_spans(cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Self:
        return cls(values[expand_spans(starts, ends)], lengths_to_bounds(ends - starts))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the start positions at which a window of ``length`` values stays within its row."""
        starts, ends = self.bounds[:-1], self.bounds[1:]
        is_valid_start = np.ones(len(self.values), bool)
        is_valid_start[expand_spans(np.maximum(ends - length + 1, starts), ends)] = (
            False
        )
        return is_valid_start

    def runs(
        self, mask: np.ndarray, *labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal true runs in ``mask``, split at row boundaries and label changes."""
        is_boundary = np.append(flag_run_starts(mask, *labels), True)
        is_boundary[self.bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        is_selected = mask[run_bounds[:-1]]
        return run_bounds[:-1][is_selected], run_bounds[1:][is_selected]

    def cut(self, is_boundary: np.ndarray) -> tuple[Self, np.ndarray]:
        """Split rows before each flagged position. Return the segments and each original row's offsets into them."""
        is_boundary = np.append(is_boundary, True)
        is_boundary[self.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        return type(self)(self.values, segment_bounds), np.searchsorted(
            segment_bounds, self.bounds
        )

    def take(self, rows: np.ndarray) -> Self:
        return self.of_spans(self.values, self.bounds[:-1][rows], self.bounds[1:][rows])

    def joined(self, row_bounds: np.ndarray) -> Self:
        """Concatenate the rows between each pair of consecutive ``row_bounds`` into a single row."""
        return type(self)(self.values, self.bounds[row_bounds])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of a boolean or integer array aligned with ``self.values``."""
        sums = np.zeros(len(self), np.int64)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            values, self.bounds[:-1][is_nonempty], dtype=np.int64
        )
        return sums

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values in each row by ``mask``, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_bounds(self.sums(mask)))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        values = np.ascontiguousarray(self.values)
        bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
        buffers = [
            None,
            pa.py_buffer(self.bounds * bytes_per_value),
            pa.py_buffer(values.reshape(-1).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Flag ASCII whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Tokenize on whitespace. Return the words, each with one trailing space, and each text's offsets into them."""
    padded = np.insert(texts.values, texts.bounds[1:], 32)
    in_word = ~is_whitespace(padded)
    after_word = np.zeros(len(padded), bool)
    np.greater(in_word[:-1], in_word[1:], out=after_word[1:])
    word_ends = np.flatnonzero(after_word)
    padded[word_ends] = 32
    normalized = padded[in_word | after_word]
    words = RaggedArray(
        normalized, np.concatenate(([0], np.flatnonzero(normalized == 32) + 1))
    )
    return words, np.searchsorted(word_ends, texts.bounds + np.arange(len(texts) + 1))


def dictionary_encode_rows(rows: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """The different rows as binaries, and the number among them of every row."""
    encoded = rows.to_binary().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
