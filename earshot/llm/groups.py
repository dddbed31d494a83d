"""Sort-based grouping for NumPy arrays."""

import numpy as np

from earshot.llm.ragged import flag_run_starts


class KeyGroups:
    """Group elements by an unsigned integer key and an optional secondary key, in ascending key order."""

    def __init__(self, keys: np.ndarray, secondary_keys: np.ndarray | None = None):
        self._order = _argsort_by_high_bits(keys)
        columns = [
            column[self._order]
            for column in (keys, secondary_keys)
            if column is not None
        ]
        self._opens = flag_run_starts(*columns)
        if (self._opens[1:] & (columns[0][1:] <= columns[0][:-1])).any():
            exact_order = np.lexsort(columns[::-1])
            self._order = self._order[exact_order]
            self._opens = flag_run_starts(*(column[exact_order] for column in columns))
        self._starts = np.flatnonzero(self._opens)

    def first(self, values: np.ndarray) -> np.ndarray:
        return values[self._order[self._starts]]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self._order], self._starts)

    def sizes(self) -> np.ndarray:
        return np.diff(self._starts, append=len(self._order))

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its elements, in their original order."""
        element_values = np.empty(len(self._order), group_values.dtype)
        element_values[self._order] = group_values[self._opens.cumsum() - 1]
        return element_values


def _argsort_by_high_bits(values: np.ndarray) -> np.ndarray:
    """Argsort by the high bits that fit in 64 bits alongside an index. Takes a third of the time of ``argsort``."""
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = ((values.astype(np.uint64) >> dropped_bits) << index_bits) | np.arange(
        len(values), dtype=np.uint64
    )
    packed.sort()
    return packed.view(np.int64) & ((1 << index_bits) - 1)
