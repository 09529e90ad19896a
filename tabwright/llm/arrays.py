"""NumPy utilities for ragged arrays and 64-bit hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lookup_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return splitmix64(first * np.uint64(_HASH_BASE) + second)


class KarpRabin:
    """Rolling hash over a sequence of hashes. Prefix sums make a window of any width O(1)."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers, out=self._sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of `width` values, indexed by start position."""
        window_sums = self._sums[width:] - self._sums[:-width]
        return splitmix64(window_sums * self._inverse_powers[: len(window_sums)])

    def at(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the windows defined by `starts` and `widths`."""
        window_sums = self._sums[starts + widths] - self._sums[starts]
        return splitmix64(window_sums * self._inverse_powers[starts])


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of Arrow strings. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Create a ragged array from numeric Arrow lists. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def merge_rows(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate consecutive rows so that output row `i` starts at input row `row_offsets[i]`."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def extended(self, other: RaggedArray) -> RaggedArray:
        """Return a new array with the rows of `other` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to 0."""
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        is_non_empty = self.lengths > 0
        starts = self.offsets[:-1][is_non_empty]
        totals[is_non_empty] = np.add.reduceat(self.values, starts, dtype=totals.dtype)
        return totals

    def true_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of true values within each row."""
        continues_run = np.zeros(len(self.values) + 1, bool)
        continues_run[1:-1] = self.values[1:] & self.values[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(self.values & ~continues_run[:-1])
        return starts, np.flatnonzero(self.values & ~continues_run[1:]) + 1

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
