"""Find duplicate windows within a sorted bucket, and candidates for cross-bucket duplicates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from plumbline.llm.common.arrays import merge_ranges, ragged_indices, find_run_bounds
from plumbline.llm.common.documents import DOC_KEY
from plumbline.llm.common.texts import Texts, byte_lengths
from plumbline.llm.suffix_dedup.sorting import common_prefix_length, multikey_quicksort
from plumbline.llm.suffix_dedup.stretches import (
    SEGMENT_SCHEMA,
    anchor_length,
    build_segment_batch,
)

# Rows with a non-null ``end`` are duplicate byte ranges. The rest are unresolved segments.
COMPARED_SCHEMA = f"{SEGMENT_SCHEMA}, end int"


def compare_buckets(
    batches: Iterator[pa.RecordBatch], length: int, backward: bool, bucket_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges and unresolved boundary segments of each bucket.

    Segments must be sorted by anchor, then by the bytes after it (before it if ``backward``).
    """
    for batch in batches:
        for offset in range(0, len(batch), bucket_rows):
            bucket = _SuffixBucket(batch.slice(offset, bucket_rows), length)
            yield bucket.repeats()
            yield bucket.on_boundaries(backward)


class _SuffixBucket:
    """Sorted suffixes for one bucket of segments, grouped by anchor."""

    def __init__(self, rows: pa.RecordBatch, length: int):
        self.keys = rows.select(DOC_KEY)
        self.length = length
        self.start = rows["start"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.sides = list(
            zip(rows["behind"].to_pylist(), rows["ahead"].to_pylist(), strict=True)
        )
        self.texts = texts = Texts(
            [behind[::-1] + ahead for behind, ahead in self.sides]
        )
        self.lead = byte_lengths(rows["behind"])
        self.windows = texts.ends - texts.starts - length + 1

        anchors = texts.starts + self.lead
        anchor_rank = multikey_quicksort(
            texts, anchors, anchors + anchor_length(length)
        )
        segment_rank = multikey_quicksort(texts, texts.starts, texts.ends, anchor_rank)
        self.has_twin = np.bincount(segment_rank, self.copies)[segment_rank] > 1
        self.at_edge = (anchor_rank == anchor_rank[0]) | (
            anchor_rank == anchor_rank[-1]
        )

        # Identical segments are duplicates in full, so the suffix sort uses one representative.
        # An interior anchor group needs that sort only if it still has an unresolved segment.
        needs_sort = (np.bincount(anchor_rank) > 1) & (
            np.bincount(anchor_rank, ~self.has_twin) > 0
        )
        representatives = np.sort(np.unique(segment_rank, return_index=True)[1])
        representatives = representatives[
            (needs_sort[anchor_rank] | self.at_edge)[representatives]
        ]
        representative_idx, self.step = ragged_indices(self.windows[representatives])
        self.stretch = representatives[representative_idx]
        self.depth = self.lead[self.stretch] - self.step
        suffixes = texts.starts[self.stretch] + self.step
        group_keys = anchor_rank[self.stretch] * length + self.depth
        self.rank = multikey_quicksort(texts, suffixes, suffixes + length, group_keys)

    def repeats(self) -> pa.RecordBatch:
        """Return the byte ranges of windows that occur more than once in the bucket."""
        duplicate_idx = np.flatnonzero(self.has_twin)
        is_repeated = np.bincount(self.rank)[self.rank] > 1
        segment_idx, range_starts, range_ends = merge_ranges(
            np.concatenate([duplicate_idx, self.stretch[is_repeated]]),
            np.concatenate([np.zeros_like(duplicate_idx), self.step[is_repeated]]),
            np.concatenate(
                [
                    (self.windows * self.copies)[duplicate_idx],
                    self.step[is_repeated] + 1,
                ]
            ),
        )
        return pa.record_batch(
            {
                **{name: self.keys[name].take(segment_idx) for name in DOC_KEY},
                "start": (self.start[segment_idx] + range_starts).astype(np.int32),
                "copies": pa.nulls(len(segment_idx), pa.int32()),
                "behind": pa.nulls(len(segment_idx), pa.binary()),
                "ahead": pa.nulls(len(segment_idx), pa.binary()),
                "end": (self.start[segment_idx] + range_ends + self.length - 1).astype(
                    np.int32
                ),
            }
        )

    def on_boundaries(self, backward: bool) -> pa.RecordBatch:
        """Return the distinct windows that may also occur in another bucket, as trimmed segments.

        A window determines a prefix of its segment's sort key. It can have a duplicate across a
        bucket boundary only if the segment at that boundary shares the prefix.
        """
        anchor_len = anchor_length(self.length)
        prefix_len = anchor_len + self.depth if backward else self.length - self.depth
        candidates = np.flatnonzero(
            prefix_len <= self._shared_with_edges(anchor_len, backward)[self.stretch]
        )
        candidates = candidates[
            np.sort(np.unique(self.rank[candidates], return_index=True)[1])
        ]

        bounds = find_run_bounds(self.stretch[candidates])
        first = candidates[bounds[:-1]]
        last = candidates[bounds[1:] - 1]
        segment_idx = self.stretch[first]
        offsets = (
            self.step[first],
            self.lead[segment_idx],
            self.step[last] + self.length,
        )
        batch = build_segment_batch(
            self.keys.take(segment_idx),
            self.start[segment_idx] + self.step[first],
            np.ones_like(segment_idx),
            self.texts,
            tuple(self.texts.starts[segment_idx] + offset for offset in offsets),
        )
        return batch.append_column("end", pa.nulls(len(segment_idx), pa.int32()))

    def _shared_with_edges(self, width: int, backward: bool) -> np.ndarray:
        """Return each sort key's longest common prefix length with the first or last key."""
        boundary_idx = np.flatnonzero(self.at_edge)
        sides = (self.sides[index] for index in boundary_idx)
        keys = Texts(
            [ahead[:width] + behind if backward else ahead for behind, ahead in sides]
        )
        sizes = keys.ends - keys.starts
        max_lcp = np.zeros(len(self.sides), np.int64)
        for edge in (0, -1):
            edge_starts = np.full(len(boundary_idx), keys.starts[edge])
            lcp = common_prefix_length(
                keys, keys.starts, edge_starts, np.minimum(sizes, sizes[edge])
            )
            max_lcp[boundary_idx] = np.maximum(max_lcp[boundary_idx], lcp)
        return max_lcp
