"""Vectorized comparison and sorting of byte strings in a shared buffer."""

import numpy as np

from plumbline.llm.common.arrays import counts_to_offsets
from plumbline.llm.common.texts import Texts

# String bytes per sort key. The key's last byte indicates whether the string ends within them.
_KEY_BYTES = 7


def multikey_quicksort(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return the zero-based rank of each byte range, ordered by group and then by content.

    Implements Bentley and Sedgewick's three-way radix quicksort, vectorized over all active
    partitions. Each is split around a random pivot key into less, equal and greater, and only the
    equal partition advances to the next key. Equal strings in a group share the same rank.
    """
    count = len(starts)
    groups = np.zeros(count, np.int64) if groups is None else groups
    _, partition, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    first_rank = counts_to_offsets(sizes)[:-1]
    ranks = first_rank[partition]

    indices = np.random.default_rng(0).permutation(np.flatnonzero(sizes[partition] > 1))
    partition, position, remaining = (
        partition[indices],
        starts[indices],
        (ends - starts)[indices],
    )
    while len(indices):
        keys = texts.load(position, np.minimum(remaining, _KEY_BYTES)).byteswap()
        keys |= np.minimum(remaining, _KEY_BYTES + 1).view(np.uint64)
        pivots = np.zeros(len(first_rank), np.uint64)
        pivots[partition] = keys
        pivot = pivots[partition]
        is_equal = keys == pivot
        subpartition = 3 * partition + is_equal + 2 * (keys > pivot)

        sizes = np.bincount(subpartition, minlength=3 * len(pivots)).reshape(-1, 3)
        first_rank = (first_rank[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        is_active = sizes > 1
        is_active[:, 1] &= pivots & 0xFF > _KEY_BYTES
        is_active = is_active.ravel()

        step = _KEY_BYTES * is_equal
        position, remaining = position + step, remaining - step
        needs_sort = is_active[subpartition]
        if not needs_sort.all():
            ranks[indices[~needs_sort]] = first_rank[subpartition[~needs_sort]]
            indices, subpartition, position, remaining = (
                arr[needs_sort] for arr in (indices, subpartition, position, remaining)
            )
        partition = (np.cumsum(is_active) - 1)[subpartition]
        first_rank = first_rank[is_active]
    return ranks


def common_prefix_length(
    texts: Texts, left_starts: np.ndarray, right_starts: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of offsets, capped at ``limit``."""
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.flatnonzero(limit > 0)
    offset = 0
    while len(active):
        remaining = limit[active] - offset
        difference = texts.load(left_starts[active] + offset, remaining) ^ texts.load(
            right_starts[active] + offset, remaining
        )
        equal_bytes = np.bitwise_count(~difference & (difference - 1)) >> 3
        lengths[active] = offset + np.minimum(equal_bytes, remaining)
        active = active[(difference == 0) & (remaining > 8)]
        offset += 8
    return lengths
