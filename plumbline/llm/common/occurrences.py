"""Match fingerprints across a corpus with one shuffle and no hot keys.

Duplicates within a batch of texts are resolved locally. Only the batch's first occurrence of a
fingerprint is compared across batches, so even a very common passage contributes just one row per
batch to its fingerprint's group.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumbline.llm.common.arrays import merge_ranges, find_run_bounds
from plumbline.llm.common.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("row", "i4"),
        ("fingerprint", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("repeated", "?"),
    ]
)
_OCCURRENCE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, fingerprint bigint, start int, end int, repeated boolean"
)

# Maps a text column to ``make_occurrences`` arrays, ordered by row and then by position.
OccurrenceFinder = Callable[[pa.Array], Iterator[np.ndarray]]


def make_occurrences(
    row_ids: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a structured array of fingerprinted text ranges. Offsets may use any unit."""
    occurrences = np.zeros(len(row_ids), _OCCURRENCE_DTYPE)
    occurrences["row"], occurrences["fingerprint"] = row_ids, hashes.view(np.int64)
    occurrences["start"], occurrences["end"] = starts, ends
    return occurrences


def find_previously_seen_ranges(docs: DataFrame, finder: OccurrenceFinder) -> DataFrame:
    """Return each document's ``ranges`` whose fingerprint occurs earlier in it or under a lower id.

    Rows with the same id and text count as one document.
    """
    rank = F.rank().over(_fingerprint_window().orderBy(*DOC_KEY, "start"))
    return _collect_ranges(
        _find_occurrences(docs, finder, merge_equal_rows=True), rank > 1
    )


def find_repeated_ranges(docs: DataFrame, finder: OccurrenceFinder) -> DataFrame:
    """Return each document's ``ranges`` whose fingerprint occurs elsewhere, counting duplicate rows."""
    in_other_batch = F.count("*").over(_fingerprint_window()) > 1
    return _collect_ranges(
        _find_occurrences(docs, finder, merge_equal_rows=False),
        F.col("repeated") | in_other_batch,
    )


def _fingerprint_window() -> WindowSpec:
    """Partition by fingerprint, or by document for locally resolved ranges, which have none."""
    return Window.partitionBy(F.coalesce("fingerprint", F.xxhash64(*DOC_KEY)))


def _collect_ranges(occurrences: DataFrame, condition: Column) -> DataFrame:
    """Collect each document's locally resolved duplicates and any ranges matching ``condition``."""
    return (
        occurrences.withColumn("wanted", F.isnull("fingerprint") | condition)
        .filter("wanted")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    )


def _find_occurrences(
    docs: DataFrame, finder: OccurrenceFinder, merge_equal_rows: bool
) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if merge_equal_rows:
                batch = batch.take(
                    find_run_bounds(*(batch[name].to_numpy() for name in DOC_KEY))[:-1]
                )
            if chunks := [
                _resolve_local_duplicates(chunk) for chunk in finder(batch["text"])
            ]:
                first_in_chunks, duplicates = zip(*chunks, strict=True)
                first_in_batch, cross_chunk_duplicates = _resolve_local_duplicates(
                    np.concatenate(first_in_chunks)
                )
                yield _to_record_batch(batch, first_in_batch, settled=False)
                yield _to_record_batch(
                    batch,
                    _merge_occurrences(
                        np.concatenate([*duplicates, cross_chunk_duplicates])
                    ),
                    settled=True,
                )

    # Sorting puts the earliest occurrences first and keeps batches deterministic on task retries.
    return (
        select_keyed_texts(docs)
        .sortWithinPartitions(*DOC_KEY)
        .mapInArrow(scan_batches, _OCCURRENCE_SCHEMA)
    )


def _resolve_local_duplicates(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each fingerprint and the merged ranges of all later ones."""
    order = np.argsort(occurrences["fingerprint"])
    bounds = find_run_bounds(occurrences["fingerprint"][order])
    first_indices = np.minimum.reduceat(order, bounds[:-1])
    first_occurrences = occurrences.take(first_indices)
    first_occurrences["repeated"] |= np.diff(bounds) > 1
    return first_occurrences, _merge_occurrences(np.delete(occurrences, first_indices))


def _merge_occurrences(occurrences: np.ndarray) -> np.ndarray:
    row_ids, starts, ends = merge_ranges(
        occurrences["row"], occurrences["start"], occurrences["end"]
    )
    return make_occurrences(row_ids, np.zeros(len(row_ids), np.int64), starts, ends)


def _to_record_batch(
    batch: pa.RecordBatch, occurrences: np.ndarray, settled: bool
) -> pa.RecordBatch:
    columns = {name: batch[name].take(occurrences["row"].copy()) for name in DOC_KEY}
    columns |= {
        name: pa.array(occurrences[name].copy()) for name in _OCCURRENCE_DTYPE.names[1:]
    }
    if settled:
        columns["fingerprint"] = pa.nulls(len(occurrences), pa.int64())
    return pa.record_batch(columns)
