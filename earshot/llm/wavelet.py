"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence of ids stored as searchable bit planes.

Each plane holds one bit of every id's code. Between planes, the ids are stably partitioned by that bit, zeros first.
Rank and select queries follow this permutation to access, count and locate ids without decoding the sequence.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from earshot.llm.ragged import lengths_to_bounds

# Cumulative popcounts are precomputed per block of this many bits, adding 12.5% to the size of a plane.
_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
# Batch size for the select queries that locate occurrences.
_SELECT_BATCH = 1 << 16


@dataclass(frozen=True)
class BitPlane:
    """A bit vector of ``size`` bits in little-endian words, zero-padded to the first block boundary past ``size``."""

    words: np.ndarray
    size: int

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        packed = np.packbits(bits, bitorder="little")
        padding = (len(bits) // _BLOCK_BITS + 1) * (_BLOCK_BITS // 8) - len(packed)
        return cls(np.pad(packed, (0, padding)).view("<u8"), len(bits))

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return lengths_to_bounds(
            np.bitwise_count(self.words)
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1, dtype=np.int64)
        )

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before_block[-1])

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions // 64] >> (positions % 64).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = np.where(
            prefix_bits > 0,
            self.words.reshape(-1, _BLOCK_WORDS)[blocks] << (64 - prefix_bits) % 64,
            0,
        )
        return self._ones_before_block[blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        ones = self._ones_before_block
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.words.reshape(-1, _BLOCK_WORDS)[blocks]
        words = words if bit else ~words
        remaining = (ranks - block_ranks[blocks])[:, None]
        counts = np.bitwise_count(words).astype(np.int64)
        skip_words = counts.cumsum(axis=1) <= remaining
        word_indices = skip_words.sum(axis=1, keepdims=True)
        bits = np.unpackbits(
            np.take_along_axis(words, word_indices, 1).view(np.uint8),
            axis=1,
            bitorder="little",
        )
        skip_bits = bits.cumsum(axis=1, dtype=np.uint8) <= remaining - (
            counts * skip_words
        ).sum(axis=1, keepdims=True)
        return blocks * _BLOCK_BITS + word_indices[:, 0] * 64 + skip_bits.sum(axis=1)

    def moved(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids encoded as indices into ``alphabet``, with ``planes`` ordered most significant bit first."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> Self:
        """Build a matrix, assigning small codes to frequent ids so the upper planes are sparse and compress well."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = (
                np.concatenate((codes.compress(~bits), codes.compress(bits)))
                if shift
                else codes
            )
        return cls(alphabet.astype("<u4"), planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def unpacked(self) -> np.ndarray:
        """Decode the full sequence by inverting the permutations from the last plane to the first."""
        codes = (
            self.planes[-1].unpacked().astype(np.min_scalar_type(len(self.alphabet)))
        )
        for shift, plane in enumerate(reversed(self.planes[:-1]), 1):
            bits = plane.unpacked()
            restored = np.empty_like(codes)
            restored[np.flatnonzero(~bits)] = codes[: plane.zeros]
            restored[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = restored
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.moved(positions, bits)
        return self.alphabet[codes]

    def count(self, id_: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of an id in ``[start, end)``."""
        lo, hi = self._gathered(id_, start, len(self) if end is None else end)
        return hi - lo

    def occurrences(self, id_: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        result = np.arange(*self._gathered(id_, 0, len(self)))
        for start in range(0, len(result), _SELECT_BATCH):
            positions = result[start : start + _SELECT_BATCH]
            for plane in reversed(self.planes):
                bit = positions[0] >= plane.zeros
                positions[:] = plane.select(bit, positions - bit * plane.zeros)
        return result

    def _gathered(self, id_: int, start: int, end: int) -> list[int]:
        """Map an id's occurrences in ``[start, end)`` to their contiguous range after the final permutation."""
        codes = np.flatnonzero(self.alphabet == id_)
        if not len(codes):
            return [0, 0]
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.moved(bounds, bool(codes[0] >> shift & 1))
        return bounds.tolist()
