"""NumPy and Arrow helpers for the work inside a task.

Ragged data is one flat array and its ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For every value, the number of its row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, end to end."""
    bounds = sizes_to_bounds(sizes)
    positions = np.repeat(starts - bounds[:-1], sizes)
    positions += np.arange(bounds[-1], dtype=np.min_scalar_type(-bounds[-1] - 1))
    return positions


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row, 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=dtype)
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct integer with the ascending positions at which it stands."""
    order = np.argsort(values, kind="stable")
    bounds = run_bounds(values[order])
    for start, end in zip(bounds, bounds[1:]):
        yield int(values[order[start]]), order[start:end]


def find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted keys are there, as positions in ``wanted`` and in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    found = np.flatnonzero(sorted_keys[at] == wanted)
    return found, at[found]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the constants of the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


class HashIndex:
    """Finds distinct 64-bit integers by hashing. Those that lose their slot in one table go to a smaller one."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys, self._tables = keys, []
        numbers = np.arange(len(keys), dtype=np.min_scalar_type(-len(keys) - 1))
        while len(keys):
            self._tables.append(
                table := np.full(1 << len(keys).bit_length(), -1, numbers.dtype)
            )
            slots = self._slots(keys, len(self._tables) - 1)
            table[slots] = numbers
            is_displaced = table.take(slots) != numbers
            keys = keys[is_displaced]
            numbers = numbers[is_displaced]

    def positions(self, wanted: np.ndarray, first_table: int = 0) -> np.ndarray:
        """The position of each wanted key among the keys, or -1."""
        if first_table == len(self._tables) or not len(wanted):
            return np.full(len(wanted), -1)
        at = (
            self._tables[first_table]
            .take(self._slots(wanted, first_table))
            .astype(np.int64)
        )
        taken = np.flatnonzero((self._keys.take(at) != wanted) & (at >= 0))
        at[taken] = self.positions(wanted.take(taken), first_table + 1)
        return at

    def _slots(self, keys: np.ndarray, table: int) -> np.ndarray:
        """The top bits of the product with an odd number, which is another for each table."""
        slots = keys.view(np.uint64) * np.uint64(
            pow(0x9E3779B97F4A7C15, table + 1, 1 << 64)
        )
        slots >>= 65 - len(self._tables[table]).bit_length()
        return slots.view(np.int64)


class ArrayCache:
    """Remembers a function of non-negative integers in a fixed number of slots, one candidate slot per integer."""

    def __init__(
        self, function: Callable[[np.ndarray], np.ndarray], slots: np.ndarray
    ) -> None:
        """``function`` takes ascending integers, and ``slots`` is the room for its results."""
        self._function = function
        self._values = slots
        self._keys = np.full(len(slots), -1)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = (splitmix64(keys) % len(self._keys)).view(np.int64)
        values = self._values[slots]
        missed = np.flatnonzero(self._keys[slots] != keys)
        if len(missed):
            new_keys, which = np.unique(keys[missed], return_inverse=True)
            values[missed] = self._function(new_keys)[which]
            self._keys[slots[missed]], self._values[slots[missed]] = (
                keys[missed],
                values[missed],
            )
        return values


def release_memory() -> None:
    """Give freed memory back to the system. A worker outlives its tasks and would keep the most that any took."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Ragged data as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as the fields of an Arrow column."""
    return pa.record_batch(fields).to_struct_array()
