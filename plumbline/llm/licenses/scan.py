"""Detect licenses by fingerprint lookup followed by sequence alignment. Requires no shuffle."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.common.arrays import (
    group_into_lists,
    merge_ranges,
    make_struct_array,
)
from plumbline.llm.common.documents import with_struct_fields
from plumbline.llm.common.texts import ByteRanges, Texts, make_text_udf
from plumbline.llm.licenses.alignment import align
from plumbline.llm.licenses.index import TemplateIndex, HashedTemplate, hash_words
from plumbline.llm.licenses.templates import TEMPLATES, Template

# Caps the index, which is sent to every task. Several times the size of all SPDX license texts.
MAX_TEMPLATE_CHARS = 2**25

_RESULT_SCHEMA = """matches array<struct<license: string, coverage: double, start: bigint, end: bigint,
    spans: array<struct<start: bigint, end: bigint>>>>"""

_UNCLAIMED = -1


class _Match(NamedTuple):
    owner: int
    words: list[int]
    wording: HashedTemplate
    band: tuple[int, int]
    score: int

    @property
    def license(self) -> str:
        return self.wording.license

    @property
    def coverage(self) -> float:
        return len(self.words) / len(self.wording.words)

    @property
    def extent(self) -> slice:
        return slice(self.words[0], self.words[-1] + 1)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
    quote_words: int = 30,
) -> DataFrame:
    """Add each document's license ``matches``, in order, and the sorted names of its ``licenses``.

    Each match contains the ``license``, its ``coverage`` (the fraction of template words aligned),
    ``start`` and ``end`` offsets in code points, and the ``spans`` that match the template word
    for word. Overlaps are resolved by alignment score, with ties broken by higher coverage and
    then by template order.

    A match must contain the template's keywords and either reach ``min_coverage`` (a full match)
    or align at least ``quote_words`` words (a partial match). A one-line notice must therefore be
    nearly complete, while an excerpt of a long license is reported with its actual coverage. A
    partial match is truncated at a full match or a better partial match, but absorbs any notice
    of the same license that it fully contains.

    Null or empty text has no matches, and long text is never truncated. Rows are processed
    independently, so null ids and duplicate rows are allowed. Other columns pass through unless an
    output column overwrites them. Empty input produces empty output.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    index = TemplateIndex(templates)
    scan_batch = partial(
        _scan, index=index, min_coverage=min_coverage, quote_words=quote_words
    )
    scanned_df = with_struct_fields(
        docs, make_text_udf(scan_batch, _RESULT_SCHEMA)("text")
    )
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct("matches.license"))
    )


def _scan(
    texts: Texts, index: TemplateIndex, min_coverage: float, quote_words: int
) -> pa.StructArray:
    def is_full_match(match: _Match) -> bool:
        return match.coverage >= min_coverage

    def is_valid_match(match: _Match) -> bool:
        meets_threshold = is_full_match(match) or len(match.words) >= quote_words
        return meets_threshold and match.wording.key_words.issubset(
            hashes[match.words].tolist()
        )

    words, hashes = hash_words(texts)
    # For each word, the index of the match that covers it.
    match_ids = np.full(len(hashes), _UNCLAIMED, np.int32)
    matches = []
    candidates = filter(
        is_valid_match, _align_candidates(index, words, hashes, quote_words)
    )
    for match in sorted(
        candidates, key=lambda m: (not is_full_match(m), -m.score, -m.coverage)
    ):
        if (match_ids[match.extent] == _UNCLAIMED).all():
            segments = [match]
        else:
            segments = (
                []
                if is_full_match(match)
                else _realign_unclaimed_regions(match, hashes, match_ids, matches)
            )
        for segment in filter(is_valid_match, segments):
            match_ids[segment.extent] = len(matches)
            matches.append(segment)
    final_matches = [
        match for i, match in enumerate(matches) if (match_ids[match.extent] == i).all()
    ]
    return make_struct_array(
        matches=_to_list_array(sorted(final_matches), texts, words)
    )


def _align_candidates(
    index: TemplateIndex, words: ByteRanges, hashes: np.ndarray, quote_words: int
) -> Iterator[_Match]:
    for doc_index, template, low, high in index.candidates(words, hashes, quote_words):
        start = max(low, int(words.bounds[doc_index]))
        end = min(high + len(template.words), words.bounds[doc_index + 1])
        yield from _find_best_alignment(
            hashes[start:end].tolist(), start, doc_index, template, (low, high)
        )


def _find_best_alignment(
    region: list[int],
    start: int,
    doc_index: int,
    template: HashedTemplate,
    band: tuple[int, int],
) -> Iterator[_Match]:
    """Yield the template's best alignment, if any, with the region at word offset ``start``."""
    if template.key_words.issubset(region):
        score, pairs = align(template.words, region, band[0] - start, band[1] - start)
        if pairs:
            yield _Match(
                doc_index,
                [start + column for _, column in pairs],
                template,
                band,
                score,
            )


def _realign_unclaimed_regions(
    partial_match: _Match,
    hashes: np.ndarray,
    match_ids: np.ndarray,
    matches: list[_Match],
) -> Iterator[_Match]:
    """Realign a partial match in the gaps between other matches, which it may overlap by chance.

    A notice of the same license is absorbed if all of its words are in the partial match.
    """

    def is_subsumed(match: _Match) -> bool:
        return match.license == partial_match.license and set(match.words).issubset(
            partial_match.words
        )

    extent_ids = match_ids[partial_match.extent]
    is_available = np.isin(
        extent_ids,
        [
            i
            for i in np.unique(extent_ids)
            if i == _UNCLAIMED or is_subsumed(matches[i])
        ],
    )
    boundaries = partial_match.words[0] + np.flatnonzero(
        np.diff(is_available, prepend=False, append=False)
    )
    for start, end in boundaries.reshape(-1, 2).tolist():
        region = hashes[start:end].tolist()
        yield from _find_best_alignment(
            region,
            start,
            partial_match.owner,
            partial_match.wording,
            partial_match.band,
        )


def _to_list_array(
    matches: list[_Match], texts: Texts, words: ByteRanges
) -> pa.ListArray:
    doc_indices = np.array([match.owner for match in matches], np.int64)
    word_indices = np.array(
        [word for match in matches for word in match.words], np.int64
    )
    match_ids = np.arange(len(matches))
    span_match_ids = np.repeat(
        match_ids, np.array([len(match.words) for match in matches], np.int64)
    )
    span_match_ids, start_word, end_word = merge_ranges(
        span_match_ids, word_indices, word_indices + 1
    )
    byte_offsets = np.array([words.starts[start_word], words.ends[end_word - 1]])
    start, end = texts.code_points(doc_indices[span_match_ids], byte_offsets)
    match_structs = make_struct_array(
        license=pa.array([match.license for match in matches], pa.string()),
        coverage=pa.array([match.coverage for match in matches], pa.float64()),
        start=start[np.searchsorted(span_match_ids, match_ids)],
        end=end[np.searchsorted(span_match_ids, match_ids, "right") - 1],
        spans=group_into_lists(
            span_match_ids, make_struct_array(start=start, end=end), len(matches)
        ),
    )
    return group_into_lists(doc_indices, match_structs, len(texts))
