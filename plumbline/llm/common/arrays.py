"""Vectorised building blocks for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, so that every bit of the result depends on all of theirs."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, at the index of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths laid end to end: each item's run, and its index in that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes, without the last item's, add up to less than the limit."""
    for start, end in pairwise(
        find_run_bounds(counts_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def merge_ranges(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each owner's half-open ranges of 32-bit positions in order, merged where they touch."""
    base = owners.astype(np.int64) << 32
    order = np.argsort(base + starts)
    opening = (base + starts)[order]
    reach = np.maximum.accumulate((base + ends)[order])
    apart = np.ones(len(order) + 1, bool)
    apart[1:-1] = opening[1:] > reach[:-1]
    opening = opening[apart[:-1]]
    reach = reach[apart[1:]]
    return opening >> 32, opening & 0xFFFFFFFF, reach & 0xFFFFFFFF


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    owners: np.ndarray, values: np.ndarray | pa.Array, count: int
) -> pa.ListArray:
    """One list for each of ``count`` owners, from values that are sorted by their owner."""
    offsets = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_struct_lists(lists: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """The owner and the named fields of every record in a column of lists. Null lists are empty."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    items = lists.flatten()
    columns = (items.field(name).to_numpy(zero_copy_only=False) for name in fields)
    return np.repeat(np.arange(len(lists)), counts), *columns
