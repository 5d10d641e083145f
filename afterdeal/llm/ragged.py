"""Ragged arrays stored as flat values and offsets, so that numpy can vectorize over a batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build from values and their row indices. Both must be sorted by row index."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array, which must not contain nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: np.dtype | str = "u1") -> "Ragged":
        """Build from an Arrow string or binary array, viewing each value's bytes as ``dtype``."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        sizes = self.offsets[1:][row_indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], sizes_to_offsets(mask)[self.offsets])

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the row of ``table`` at that index."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def append(self, other: "Ragged") -> "Ragged":
        """Return a new array with the rows of ``other`` appended."""
        offsets = np.concatenate([self.starts, other.offsets + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct values in each row and their counts. Values must be below 2**32."""
        keys = np.sort(self.owners << 32 | self.values)
        starts = np.flatnonzero(run_starts(keys))
        distinct = Ragged.of_owners(
            keys[starts] & 0xFFFFFFFF, keys[starts] >> 32, len(self)
        )
        return distinct, np.diff(starts, append=len(keys))

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self, dtype: np.dtype | str) -> pa.Array:
        """Convert to an Arrow binary array, encoding each row's values as ``dtype``."""
        values = np.ascontiguousarray(self.values, dtype)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)
