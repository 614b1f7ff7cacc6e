"""NumPy ragged array and hash table for vectorized processing of document batches."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2**64 / golden ratio). It is odd and mixes keys into the high bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def numbered(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning its distinct values and the indices into them."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        """Build a ragged array from Python lists."""
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Create a view of an Arrow string or binary array. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        if not len(array):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array) -> "Ragged":
        """Create a view of a numeric Arrow list array."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(array.flatten().to_numpy(), lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return self.of_binary(self.to_binary().take(indices), self.values.dtype)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each row by a boolean mask, preserving the row count."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate adjacent rows into groups bounded by the row indices in ``group_offsets``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32, copy=False)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class HashTable:
    """A vectorized linear-probing hash table mapping up to ``capacity`` 64-bit keys to integers."""

    def __init__(self, capacity: int):
        self._bits = (2 * max(capacity, 1) - 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._values = np.full(1 << self._bits, -1, np.int32)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_RATIO_64) >> (64 - self._bits)).view(
            np.int64
        )

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert keys with non-negative values. Existing keys keep their current value."""
        slots = self._home(keys)
        while keys.size:
            is_free = self._values[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._after(slots[~inserted])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self._home(keys)
        values = self._values[slots]
        pending = np.flatnonzero((values >= 0) & (self._keys[slots] != keys))
        slots = slots[pending]
        while pending.size:
            slots = self._after(slots)
            values[pending] = slot_values = self._values[slots]
            is_collision = (slot_values >= 0) & (self._keys[slots] != keys[pending])
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values
