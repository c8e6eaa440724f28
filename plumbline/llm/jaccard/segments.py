"""Partition-based signatures: any two similar sets share one (Deng, Li, Wen and Feng, 2015).

A set of ``n`` shingles differs from a similar set of equal or greater size in at most
``n * (1 - t) / t`` shingles. The shingle universe is hash-partitioned into segments, which are the
same for all sets in a size band. Probing a segment's subset finds every set that is identical in
that segment, and also probing its one-deletion neighbourhood finds every set that differs there in
one shingle. Each of these two probes is called a unit. The number of units that miss a similar set
is at most the number of differing shingles, so a set can probe just its cheapest units, provided it
probes one more than that bound.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from plumbline.llm.common.arrays import (
    flatten_struct_lists,
    hash_ngrams,
    group_into_lists,
    mix64,
    counts_to_offsets,
    ragged_indices,
    make_struct_array,
    find_run_bounds,
)
from plumbline.llm.common.texts import Texts

SIGNATURES_SCHEMA = "size bigint, postings array<struct<signature: bigint, unit: int>>"
ALLOCATED_SCHEMA = """array<struct<signature: bigint, list: struct<length: bigint, head: bigint>,
    is_empty: boolean, probes: boolean>>"""

# The maximum set size in each band.
_BAND_LIMITS = np.unique((1.4 ** np.arange(66)).astype(np.int64))

# Marks a posting in a lower size band: it is indexed for smaller sets to find, but never probes.
_INDEX_ONLY_UNIT = -1


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: the shingle size in ``words`` and the inclusive Jaccard ``threshold``."""

    words: int
    threshold: Fraction

    def units_needed(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator + 1

    def segments(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count, with slack so even its largest set can skip some."""
        required_units = self.units_needed(_BAND_LIMITS[bands])
        return required_units + required_units // 10 + np.minimum(required_units - 1, 2)

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_LIMITS, sizes)


def _empty_signature(bands: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Return the signature of the empty subset for each band and segment.

    A subset's signature is this value plus its shingle hashes, so a deletion is a subtraction.
    """
    return mix64(bands << 32 | segments)


def sign(texts: Texts, similarity: Similarity, deletions: bool) -> pa.StructArray:
    """Compute each text's set size, and its postings in every band that may hold a smaller match.

    Unit ``2 * i`` is the subset in segment ``i``; ``2 * i + 1`` is its one-deletion neighbourhood.
    """
    shingles, sizes = _hash_shingle_sets(texts, similarity.words)
    max_band = _size_band(sizes)
    band_counts = np.where(
        sizes > 0, max_band - _size_band(similarity.smallest_partner(sizes)) + 1, 0
    )
    text_idx, band_offset = ragged_indices(band_counts)
    band = max_band[text_idx] - band_offset
    segment_counts = similarity.segments(band)

    text_band_idx, shingle_idx = ragged_indices(sizes[text_idx])
    shingle = shingles[counts_to_offsets(sizes)[text_idx][text_band_idx] + shingle_idx]
    bucket = counts_to_offsets(segment_counts)[text_band_idx] + (
        (shingle >> 32).view(np.int64) * segment_counts[text_band_idx] >> 32
    )

    text_band_idx, segment = ragged_indices(segment_counts)
    signature = _empty_signature(band[text_band_idx], segment)
    np.add.at(signature, bucket, shingle)
    unit = 2 * segment
    if deletions:
        text_band_idx = np.concatenate([text_band_idx, text_band_idx[bucket]])
        order = np.argsort(text_band_idx, kind="stable")
        signature = np.concatenate([signature, signature[bucket] - shingle])[order]
        unit = np.concatenate([unit, unit[bucket] + 1])[order]
        text_band_idx = text_band_idx[order]

    unit = np.where(band_offset[text_band_idx] == 0, unit, _INDEX_ONLY_UNIT).astype(
        np.int32
    )
    postings = make_struct_array(signature=signature.view(np.int64), unit=unit)
    return make_struct_array(
        size=sizes,
        postings=group_into_lists(text_idx[text_band_idx], postings, len(texts)),
    )


def _hash_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    texts = texts.lowered()
    words = texts.words()
    word_hashes = texts.hashes(words.starts, words.ends)
    ngram_hashes = hash_ngrams(word_hashes, width)
    sets = [
        (
            np.sort(ngram_hashes[offset : offset + count - width + 1])
            if count >= width
            else hash_ngrams(word_hashes[offset : offset + count], max(count, 1))
        )
        for offset, count in zip(
            words.bounds.tolist(), words.counts.tolist(), strict=False
        )
    ]
    shingles = np.concatenate(sets)
    text_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    distinct_idx = find_run_bounds(text_idx, shingles)[:-1]
    return shingles[distinct_idx], np.bincount(
        text_idx[distinct_idx], minlength=len(texts)
    )


def allocate_probes(
    sizes: pa.Array,
    shared_postings: pa.ListArray,
    similarity: Similarity,
    deletions: bool,
) -> pa.ListArray:
    """Flag the shared postings in each set's cheapest units as probes.

    A unit's cost is the number of other entries in its posting lists, so a unit with no shared
    posting is free. A neighbourhood is never selected before its subset. Empty subsets rank last
    because they are not selective and would make a fixed fraction of the band candidates.
    """
    fields = "signature", "unit", "length", "head"
    set_indices, signature, unit, length, head = flatten_struct_lists(
        shared_postings, *fields
    )
    sizes = sizes.to_numpy()
    bands = _size_band(sizes)
    is_empty = signature.view(np.uint64) == _empty_signature(
        bands[set_indices], unit >> 1
    )
    posting_costs = np.where(is_empty, np.inf, length - 1)

    stride = 1 if deletions else 2
    probes = np.zeros(len(unit), bool)
    eligible_idx = np.flatnonzero(unit != _INDEX_ONLY_UNIT)
    bounds = np.searchsorted(set_indices[eligible_idx], np.arange(len(sizes) + 1))
    probe_plans = zip(
        similarity.segments(bands), similarity.units_needed(sizes), strict=True
    )
    for set_idx, (num_segments, required_units) in enumerate(probe_plans):
        posting_idx = eligible_idx[bounds[set_idx] : bounds[set_idx + 1]]
        unit_costs = np.bincount(
            unit[posting_idx], posting_costs[posting_idx], 2 * num_segments
        )
        unit_costs[1::2] = np.maximum(unit_costs[0::2], unit_costs[1::2])
        is_selected = np.zeros(len(unit_costs), bool)
        is_selected[
            stride * np.argsort(unit_costs[::stride], kind="stable")[:required_units]
        ] = True
        probes[posting_idx] = is_selected[unit[posting_idx]]
    posting_lists = make_struct_array(length=length, head=head)
    allocated = make_struct_array(
        signature=signature, list=posting_lists, is_empty=is_empty, probes=probes
    )
    return group_into_lists(set_indices, allocated, len(sizes))
