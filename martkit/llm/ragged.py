"""Variable-length rows stored in one flat array, used to hold a batch of texts within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def counting(cls, lengths: np.ndarray) -> RaggedArray:
        """Build an array where row ``i`` is ``arange(lengths[i])``."""
        starts = np.cumsum(lengths) - lengths
        return cls.of_lengths(
            np.arange(lengths.sum()) - np.repeat(starts, lengths), lengths
        )

    @classmethod
    def from_binary(
        cls, array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """View an Arrow string or binary array as rows of ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        buffers = [None, pa.py_buffer(self.offsets * self.values.itemsize), data]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each row by a boolean mask."""
        return RaggedArray.of_lengths(
            self.values[mask], self.holding(mask).sums(np.int64)
        )

    def sums(self, dtype: np.typing.DTypeLike = None) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        totals = np.zeros(len(self), dtype or self.values.dtype)
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        sorted_rows = self.holding(self.values.copy())
        for row in range(len(self)):
            sorted_rows[row].sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        distinct = RaggedArray(
            sorted_rows.values[run_starts[:-1]],
            np.searchsorted(run_starts, self.offsets),
        )
        return distinct, np.diff(run_starts)
