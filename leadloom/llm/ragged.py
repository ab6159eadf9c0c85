"""Ragged arrays: variable-length rows stored as one flat array with offsets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in that order."""
        _, byte_offsets, data = self._as_binary.take(indices).buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int64, len(indices) + 1)
            // self.values.itemsize
        )
        return RaggedArray(np.frombuffer(data, self.values.dtype, offsets[-1]), offsets)

    def between(self, start: int, end: int) -> RaggedArray:
        """Slice the rows from ``start`` to ``end`` (exclusive) without copying their values."""
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        prefix_counts = np.concatenate([[0], np.cumsum(mask)])
        return RaggedArray(self.values.compress(mask), prefix_counts.take(self.offsets))

    def extended(self, other: RaggedArray) -> RaggedArray:
        """Return a new array with the rows of ``other`` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    @cached_property
    def _as_binary(self) -> pa.Array:
        """A zero-copy Arrow binary view of the rows. Arrow copies whole rows, whereas NumPy gathers value by value."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
