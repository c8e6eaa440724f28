"""Verify candidates on their exact shingles within each tile, a bounded part of a group."""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from plumbline.llm.common.arrays import (
    counts_to_offsets,
    ragged_indices,
    find_run_bounds,
)
from plumbline.llm.common.texts import to_utf8_list
from plumbline.llm.jaccard.segments import Similarity
from plumbline.scratch import get_shuffle_partitions

TILE_KEY = ["circle", "row", "column"]

_NODE_SCHEMA = "struct<doc: bigint, variant: bigint>"

# Shingles per matrix product. At this size the counts are exact in single precision.
_COLUMN_BATCH_SIZE = 4096


def verify(
    tiles: DataFrame, texts: DataFrame, similarity: Similarity, forest: bool
) -> DataFrame:
    """Return the ``node`` to ``other`` links in each tile: all, or only a spanning ``forest``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        adjacency = _build_adjacency_matrix(to_utf8_list(tile["text"]), similarity)
        src_idx, dst_idx = (
            _build_spanning_forest(adjacency)
            if forest
            else np.nonzero(np.triu(adjacency, 1))
        )
        return pa.table(
            {"node": tile["node"].take(src_idx), "other": tile["node"].take(dst_idx)}
        )

    return (
        tiles.select(*TILE_KEY, "set_id")
        .join(texts, "set_id")
        .repartition(get_shuffle_partitions(tiles.sparkSession), *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(verify_tile, f"node {_NODE_SCHEMA}, other {_NODE_SCHEMA}")
    )


def _build_adjacency_matrix(texts: list[bytes], similarity: Similarity) -> np.ndarray:
    """Return a boolean matrix marking the pairs of texts that meet the Jaccard threshold."""
    num_texts = len(texts)
    shingle_ids, text_idx = _build_shingle_incidence(texts, similarity.words)
    sizes = np.bincount(text_idx, minlength=num_texts)

    doc_freq = np.diff(find_run_bounds(shingle_ids))
    text_idx = text_idx[np.repeat(doc_freq > 1, doc_freq)]
    column, _ = ragged_indices(doc_freq[doc_freq > 1])
    overlap = np.zeros((num_texts, num_texts), np.int64)
    for start, end in pairwise(find_run_bounds(column // _COLUMN_BATCH_SIZE)):
        incidence = np.zeros(
            (num_texts, column[end - 1] % _COLUMN_BATCH_SIZE + 1), np.float32
        )
        incidence[text_idx[start:end], column[start:end] % _COLUMN_BATCH_SIZE] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)

    numerator, denominator = similarity.threshold.as_integer_ratio()
    return denominator * overlap >= numerator * (sizes[:, None] + sizes - overlap)


def _build_shingle_incidence(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, text index) pairs in sorted order.

    Words and shingles are dictionary-encoded, so a hash collision cannot create a false link.
    """
    tokenized = (text.lower().split() for text in texts)
    padded = [words + [b""] * (width - len(words)) for words in tokenized]
    counts = np.array([len(words) for words in padded])
    word_ids = _dictionary_encode(
        pa.array(list(chain.from_iterable(padded)), pa.large_binary())
    )
    text_idx, position = ragged_indices(counts - width + 1)
    shingles = sliding_window_view(word_ids, width)[
        counts_to_offsets(counts)[text_idx] + position
    ]
    packed = pa.Array.from_buffers(
        pa.binary(4 * width), len(shingles), [None, pa.py_buffer(shingles)]
    )
    pairs = np.sort(_dictionary_encode(packed).astype(np.int64) * len(texts) + text_idx)
    return np.divmod(pairs[find_run_bounds(pairs)[:-1]], len(texts))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _build_spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each non-root node to the lowest-indexed node in its connected component."""
    root = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (root < 0))
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return non_roots, root[non_roots]
