"""Remove duplicate substrings from a corpus using a distributed suffix sort.

1. Pack suffixes into segments. Drop segments with a unique anchor, which cannot be duplicates.
2. Range-partition the rest on sampled boundaries, keyed by the bytes starting at the anchor.
3. Sort each bucket's suffixes with multikey quicksort. Adjacent equal windows are duplicates.
4. Compare suffixes that match a bucket boundary across buckets: repartition them by the bytes
   before the anchor, then group the few still on a boundary by their full window content.

Equal keys can be split across buckets, so frequent passages do not cause skew. Hashes are only a
prefilter; every duplicate is confirmed by byte comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.frames import union_all
from plumbline.llm.common.arrays import (
    flatten_struct_lists,
    group_into_lists,
    merge_ranges,
    make_struct_array,
)
from plumbline.llm.common.documents import (
    DOC_KEY,
    select_keyed_texts,
    join_document_annotations,
)
from plumbline.llm.common.occurrences import find_repeated_ranges
from plumbline.llm.common.texts import Texts, make_text_udf
from plumbline.llm.suffix_dedup.buckets import COMPARED_SCHEMA, compare_buckets
from plumbline.llm.suffix_dedup.stretches import (
    MAX_LENGTH,
    SEGMENT_SCHEMA,
    anchor_length,
    anchor_places,
    cut_stretches,
)
from plumbline.scratch import short_lived_shuffles, stage, stage_result

_RESULT_SCHEMA = """text string, kept_bytes binary, n_bytes bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, end: bigint>>"""


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, bucket_rows: int = 2500
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once in the corpus.

    Texts are read as UTF-8. Matches may overlap or occur within one document, but never span
    documents. All occurrences are removed, including the first. ``bucket_rows`` limits the number
    of segments sorted in memory at once and does not affect the result.

    Each output row has ``n_bytes``, ``n_removed``, the merged ``removed_spans`` as byte offsets and
    ``kept_bytes``. ``text`` holds the kept bytes, minus any character split by a removal. Null text
    stays null and counts as empty. Long texts are never truncated. IDs may be null or non-unique,
    and identical rows count as duplicates of each other. Other columns pass through unless an
    output column overwrites them. Empty input produces empty output.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"length must be between 1 and {MAX_LENGTH}")
    with short_lived_shuffles(docs.sparkSession):
        repeats = stage_result(lambda: _find_repeats(docs, length, bucket_rows))
    remove_ranges_udf = make_text_udf(_remove_byte_ranges, _RESULT_SCHEMA)
    return join_document_annotations(
        docs,
        repeats.rows,
        lambda annotation: remove_ranges_udf("text", annotation["ranges"]),
    )


def _find_repeats(docs: DataFrame, length: int, bucket_rows: int) -> DataFrame:
    candidates = stage(
        find_repeated_ranges(docs, partial(anchor_places, length=length))
    )
    pending_df = (
        select_keyed_texts(docs)
        .join(candidates.rows, DOC_KEY)
        .mapInArrow(partial(cut_stretches, length=length), SEGMENT_SCHEMA)
    )
    duplicate_dfs = []
    for backward in (False, True):
        compared_df = stage(
            _compare_segments(pending_df, length, backward, bucket_rows)
        ).rows
        duplicate_dfs.append(
            compared_df.filter(F.isnotnull("end")).select(*DOC_KEY, "start", "end")
        )
        pending_df = compared_df.filter(F.isnull("end")).drop("end")
    duplicate_dfs.append(_find_duplicate_windows(pending_df, length))
    ranges = F.collect_set(F.struct("start", "end")).alias("ranges")
    return union_all(duplicate_dfs).groupBy(*DOC_KEY).agg(ranges)


def _compare_segments(
    segments_df: DataFrame, length: int, backward: bool, bucket_rows: int
) -> DataFrame:
    sort_keys = (
        [F.substring("ahead", 1, anchor_length(length)), "behind"]
        if backward
        else ["ahead"]
    )
    compare = partial(
        compare_buckets, length=length, backward=backward, bucket_rows=bucket_rows
    )
    return (
        segments_df.repartitionByRange(*sort_keys, *DOC_KEY, "start")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(compare, COMPARED_SCHEMA)
    )


def _find_duplicate_windows(segments_df: DataFrame, length: int) -> DataFrame:
    """Find duplicates by exploding segments to one row per window. Use on small inputs only."""
    depth = F.col("depth")
    start = F.col("start") + F.length("behind") - depth
    content = F.substring("behind", 1, depth), F.substring("ahead", 1, length - depth)
    depths = F.sequence(length - F.length("ahead"), F.length("behind"))
    return (
        segments_df.withColumn("depth", F.explode(depths))
        .withColumn("equals", F.count("*").over(Window.partitionBy(*content)))
        .filter(F.col("equals") > 1)
        .select(*DOC_KEY, start.alias("start"), (start + length).alias("end"))
    )


def _remove_byte_ranges(texts: Texts, ranges: pa.ListArray) -> pa.StructArray:
    row_indices, starts, ends = merge_ranges(
        *flatten_struct_lists(ranges, "start", "end")
    )
    bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    kept_bytes = list(texts.items)
    valid_utf8 = list(texts.items)
    for row in np.unique(row_indices):
        row_slice = slice(bounds[row], bounds[row + 1])
        kept_ranges = zip(
            [0, *ends[row_slice]], [*starts[row_slice], None], strict=True
        )
        kept_bytes[row] = b"".join(
            texts.items[row][start:end] for start, end in kept_ranges
        )
        valid_utf8[row] = kept_bytes[row].decode(errors="ignore").encode()
    return make_struct_array(
        text=pa.array(valid_utf8, pa.binary(), mask=texts.missing).view(pa.string()),
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        n_bytes=texts.ends - texts.starts,
        n_removed=np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64),
        removed_spans=group_into_lists(
            row_indices, make_struct_array(start=starts, end=ends), len(texts)
        ),
    )
