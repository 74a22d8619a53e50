"""Helpers for ragged arrays stored as a flat array of values plus the length of each run (subarray)."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def run_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: Sequence[int]) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``lengths[i]`` values from ``starts[i]`` in increments of ``step``."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def chunk_starts(lengths: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``chunk_size`` and return their start offsets and the chunk count per run."""
    n_chunks = -(-lengths // chunk_size)
    return concat_ranges(run_offsets(lengths)[:-1], n_chunks, chunk_size), n_chunks


def run_sums(values: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Sum each run of integers or booleans. Empty runs sum to 0."""
    return np.diff(run_offsets(values)[run_offsets(lengths)])


def lists(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)


def make_struct_array(**fields: Sequence) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


class BatchCache:
    """Cache a batch function's results by key, clearing the cache once it reaches ``capacity`` keys."""

    def __init__(self, compute: Callable[[list], pa.Array], capacity: int = 400_000):
        self._compute = compute
        self._capacity = capacity
        self._forget()

    def __call__(self, keys: Sequence[Hashable]) -> pa.Array:
        if len(self._slots) >= self._capacity:
            self._forget()
        slots = np.fromiter(map(self._slots.__getitem__, keys), np.int32, len(keys))
        new_keys = list(
            islice(reversed(self._slots), len(self._slots) - len(self._values))
        )
        if new_keys:
            self._values = pa.concat_arrays(
                [self._values, self._compute(new_keys[::-1])]
            )
        return self._values.take(slots)

    def _forget(self) -> None:
        self._slots: dict[Hashable, int] = defaultdict(count().__next__)
        self._values = self._compute([])
