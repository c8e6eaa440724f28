"""Vectorised text processing over a single UTF-8 buffer, avoiding per-word loops in tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.llm.common.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    mix64,
    counts_to_offsets,
    ragged_indices,
)

# Texts are processed in chunks of roughly this size, regardless of the Arrow batch size.
CHUNK_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


# Byte classes for word tokenisation. Both treat all non-ASCII characters as word characters.
NOT_SPACE = byte_class(value for value in range(256) if not bytes([value]).isspace())
ALPHANUMERIC = byte_class(
    value for value in range(256) if value > 127 or bytes([value]).isalnum()
)


@dataclass(frozen=True)
class ByteRanges:
    """Sorted byte ranges, such as words. The ranges of text ``i`` start at index ``bounds[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first range index of each n-gram of ``width`` ranges in a text."""
        row_ids, offsets = ragged_indices(np.maximum(self.counts - width + 1, 0))
        return row_ids, self.bounds[row_ids] + offsets


class Texts:
    """Concatenated texts with a newline before and after each. Null texts are treated as empty."""

    def __init__(self, items: Sequence[bytes | None]):
        self.missing = np.array([item is None for item in items], bool)
        self.items = items = [item or b"" for item in items]
        lengths = np.fromiter(map(len, items), np.int64, len(items))
        self.starts = counts_to_offsets(lengths + 1)[:-1] + 1
        self.ends = self.starts + lengths
        self.raw = b"\n".join([b"", *items, b"\n" * 8])
        self.data = np.frombuffer(self.raw, np.uint8)
        self._eights = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))

    def __len__(self) -> int:
        return len(self.items)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return Texts([item.lower() for item in self.items])

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> ByteRanges:
        return ByteRanges(
            starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))
        )

    def words(self, class_table: bytes = NOT_SPACE) -> ByteRanges:
        """Tokenise the texts into maximal runs of bytes in the given class."""
        in_word = self.marks(class_table)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        return self.pieces(boundaries[0::2] + 1, boundaries[1::2] + 1)

    def load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian integer."""
        return self._eights[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""

        def hash_block(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                self.load(positions, remaining)
                + GOLDEN_GAMMA * remaining.view(np.uint64)
            )

        hashes = hash_block(starts, ends - starts)
        multi_block = np.flatnonzero(ends - starts > 8)
        starts = starts[multi_block] + 8
        ends = ends[multi_block]
        block_counts = (ends - starts + 7) >> 3
        range_ids, block_indices = ragged_indices(block_counts)
        positions = starts[range_ids] + (block_indices << 3)
        tail_hashes = hash_block(positions, ends[range_ids] - positions)
        hashes[multi_block] += np.add.reduceat(
            tail_hashes, counts_to_offsets(block_counts)[:-1]
        )
        return hashes

    def code_points(self, row_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of their text."""
        continuations = np.flatnonzero(self.data >> 6 == 2)
        starts = self.starts[row_ids]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - n_continuations


def to_utf8_list(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary()).to_pylist()


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def iter_text_chunks(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Split a column into chunks of whole texts, yielding each chunk's row slice and ``Texts``."""
    for rows in bounded_slices(byte_lengths(column), CHUNK_BYTES):
        yield rows, Texts(to_utf8_list(column[rows]))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func(texts, *arrays)`` as an Arrow UDF taking a text column name and extra columns."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        text, *extra_cols = columns
        return pa.concat_arrays(
            [
                func(texts, *(col[rows] for col in extra_cols))
                for rows, texts in iter_text_chunks(text)
            ]
        )

    udf = F.arrow_udf(process_batch, return_type)
    return lambda text_col, *extra_cols: udf(
        F.col(text_col).cast("string"), *extra_cols
    )
