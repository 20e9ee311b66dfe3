"""Variable-length rows stored in flat NumPy arrays, for vectorized processing of text batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


@dataclass(frozen=True)
class RaggedArray:
    """Ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(
        cls, rows: pa.Array | list[bytes], dtype: type = np.uint8
    ) -> RaggedArray:
        """Build a ragged array from non-null string or binary values."""
        array = (
            rows.cast(pa.large_binary())
            if isinstance(rows, pa.Array)
            else pa.array(rows, pa.large_binary())
        )
        _, offsets_buffer, data_buffer = array.buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @classmethod
    def cut(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Build one row per slice of ``values``, as given by ``starts`` and ``lengths``."""
        offsets = lengths_to_offsets(lengths)
        source_indices = np.repeat(starts - offsets[:-1], lengths)
        source_indices += np.arange(len(source_indices))
        return cls(values[source_indices], offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __add__(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate((self.offsets, other.offsets[1:] + self.offsets[-1]))
        return RaggedArray(np.concatenate((self.values, other.values)), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        return RaggedArray.cut(
            self.values, starts, self.offsets[1:][row_indices] - starts
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def spell_out(self, row_indices: RaggedArray) -> RaggedArray:
        """Expand ``row_indices`` by replacing each index with the values of that row."""
        gathered = self.take(row_indices.values)
        return RaggedArray(gathered.values, gathered.offsets[row_indices.offsets])

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Dictionary-encode the rows, returning the distinct rows and each original row's index into them."""
        encoded = self.to_bytes().dictionary_encode()
        return (
            RaggedArray.of_bytes(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def to_bytes(self) -> pa.Array:
        offsets_buffer = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buffer, data_buffer]
        )

    def to_byte_strings(self) -> list[bytes]:
        return self.to_bytes().to_numpy(zero_copy_only=False).tolist()

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), self.values
        )
