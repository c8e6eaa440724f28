"""Pack adjacent suffixes into segments so that each suffix costs only a few bytes to shuffle.

A window is the first ``length`` bytes of a suffix. Its anchor is its minimizer, the short substring
with the smallest hash, so equal windows have equal anchors at the same offset. A segment is a run
of windows sharing an anchor: dozens of suffixes shuffled as one string to the same sort range.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from plumbline.llm.common.arrays import (
    bounded_slices,
    flatten_struct_lists,
    merge_ranges,
    mix64,
    ragged_indices,
    find_run_bounds,
)
from plumbline.llm.common.documents import DOC_KEY, DOC_KEY_SCHEMA
from plumbline.llm.common.occurrences import make_occurrences
from plumbline.llm.common.texts import Texts, byte_lengths, to_utf8_list
from plumbline.llm.suffix_dedup.sorting import common_prefix_length

# ``ahead`` holds the bytes from the anchor on; ``behind``, reversed, those from ``start`` up to it.
# ``copies`` counts consecutive identical segments, which occur in periodic text.
SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, copies int, behind binary, ahead binary"

# Hash and position are packed into 32 bits. Chunk + piece + window size must fit the position bits.
_POSITION_MASK = np.uint32(2**19 - 1)
_CHUNK_BYTES = 2**18
_PIECE_WINDOWS = 2**17
MAX_LENGTH = 2**16

_HASH_MULTIPLIERS = mix64(np.arange(17)).astype(np.uint32) | 1


def anchor_length(length: int) -> int:
    """Return the largest power of two up to ``length / 3`` (at least 1), to keep anchors rare."""
    return 2 ** max((length // 3).bit_length() - 1, 0)


@dataclass(frozen=True)
class _Segments:
    """Segments as offsets into ``texts``. Add ``shift`` to get offsets into the text of ``row``."""

    texts: Texts
    row: np.ndarray
    shift: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def anchor_places(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each segment's range of window start offsets, keyed by its anchor hash."""
    rows = np.arange(len(column))
    window_counts = np.maximum(byte_lengths(column) - length + 1, 0)
    for segments in _iter_segments(
        column, rows, np.zeros_like(window_counts), window_counts, length
    ):
        hashes = segments.texts.hashes(
            segments.anchor, segments.anchor + anchor_length(length)
        )
        start = segments.start + segments.shift
        yield make_occurrences(segments.row, hashes, start, start + segments.windows)


def cut_stretches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield segment batches for the windows that start within each text's ``ranges``."""
    for batch in batches:
        ranges = merge_ranges(*flatten_struct_lists(batch["ranges"], "start", "end"))
        for segments in _iter_segments(batch["text"], *ranges, length):
            bounds = _find_duplicate_runs(segments, length)
            first = bounds[:-1]
            start = segments.start[first]
            yield build_segment_batch(
                batch.select(DOC_KEY).take(segments.row[first]),
                start + segments.shift[first],
                np.diff(bounds),
                segments.texts,
                (
                    start,
                    segments.anchor[first],
                    start + segments.windows[first] + length - 1,
                ),
            )


def build_segment_batch(
    keys: pa.RecordBatch,
    start: np.ndarray,
    copies: np.ndarray,
    texts: Texts,
    offsets: tuple[np.ndarray, np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    """Build a ``SEGMENT_SCHEMA`` batch from (start, anchor, end) offsets into ``texts``."""
    spans = list(zip(*(arr.tolist() for arr in offsets), strict=True))
    return pa.record_batch(
        {
            **{name: keys[name] for name in DOC_KEY},
            "start": start.astype(np.int32),
            "copies": copies.astype(np.int32),
            "behind": pa.array(
                [texts.raw[low:mid][::-1] for low, mid, _ in spans], pa.binary()
            ),
            "ahead": pa.array(
                [texts.raw[mid:high] for _, mid, high in spans], pa.binary()
            ),
        }
    )


def _iter_segments(
    column: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
) -> Iterator[_Segments]:
    """Yield segments in chunks, splitting long ranges into overlapping pieces to bound memory."""
    encoded_texts = to_utf8_list(column)
    range_idx, piece_number = ragged_indices(-((starts - ends) // _PIECE_WINDOWS))
    rows = rows[range_idx]
    starts = starts[range_idx] + piece_number * _PIECE_WINDOWS
    ends = np.minimum(starts + _PIECE_WINDOWS, ends[range_idx]) + length - 1
    for chunk in bounded_slices(ends - starts + 1, _CHUNK_BYTES):
        pieces = zip(rows[chunk], starts[chunk], ends[chunk], strict=True)
        texts = Texts([encoded_texts[row][start:end] for row, start, end in pieces])
        anchors = _find_anchors(texts.data, length)
        bounds = find_run_bounds(anchors)

        low, high = texts.starts, texts.ends - length + 1
        first_run = np.searchsorted(bounds, low, "right") - 1
        piece_idx, run_offset = ragged_indices(
            np.searchsorted(bounds, high) - first_run
        )
        run_idx = first_run[piece_idx] + run_offset
        start = np.maximum(bounds[run_idx], low[piece_idx])
        window_counts = np.minimum(bounds[run_idx + 1], high[piece_idx]) - start
        shift = (starts[chunk] - low)[piece_idx]
        anchor = anchors[start].astype(np.int64)
        yield _Segments(
            texts, rows[chunk][piece_idx], shift, start, window_counts, anchor
        )


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's anchor offset, computing rolling hashes and minima by span doubling."""
    anchor_len = anchor_length(length)
    hashes = data * _HASH_MULTIPLIERS[-1]
    for level in range(anchor_len.bit_length() - 1):
        hashes = hashes[: -(2**level)] * _HASH_MULTIPLIERS[level] + hashes[2**level :]
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint32)
    span, num_candidates = 1, length - anchor_len + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & _POSITION_MASK


def _find_duplicate_runs(segments: _Segments, length: int) -> np.ndarray:
    """Return the boundaries of each run of contiguous, identical segments."""
    start = segments.start
    window_counts = segments.windows
    candidates = np.flatnonzero(
        (np.diff(start) == window_counts[:-1]) & (np.diff(window_counts) == 0)
    )
    size = window_counts[candidates] + length - 1
    is_equal = (
        common_prefix_length(
            segments.texts, start[candidates], start[candidates + 1], size
        )
        == size
    )
    return np.delete(np.arange(len(start) + 1), candidates[is_equal] + 1)
