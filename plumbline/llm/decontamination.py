"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

The automaton holds every word n-gram of the normalised benchmark items, so each text is scanned
once regardless of the number of items, and the corpus is not shuffled.
"""

import math
from collections.abc import Callable, Sequence
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.common.arrays import (
    flatten_struct_lists,
    group_into_lists,
    merge_ranges,
    counts_to_offsets,
    make_struct_array,
)
from plumbline.llm.common.documents import (
    DOC_KEY,
    filter_documents,
    select_keyed_texts,
    join_document_annotations,
    with_struct_fields,
)
from plumbline.llm.common.texts import ALPHANUMERIC, ByteRanges, Texts, make_text_udf
from plumbline.scratch import stage, union_in_batches

_SPANS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {_SPANS_SCHEMA}, item_ids array<string>"
)
_MATCH_FIELDS = ("hit_spans", "item_ids")

_NORMALIZATION_TABLE = bytes(
    value if is_alphanumeric else ord(" ")
    for value, is_alphanumeric in enumerate(ALPHANUMERIC)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 2**22,
) -> DataFrame:
    """Annotate each document with the word spans that match an n-gram of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each of an
    item's ``fields``, such as its question and its answer, contributes all its n-grams of
    ``window`` words, or the whole field if it is shorter.

    Adds the columns ``n_words``, ``n_hit``, ``item_ids`` (sorted strings) and ``hit_spans``
    (maximal spans, with offsets both in code points of the original text and in words).

    The benchmark's size is measured before it is broadcast. If its n-grams exceed
    ``automaton_bytes``, it is split into shards of that size, which are scanned sequentially. Each
    n-gram byte takes about 60 bytes of worker memory. Only the hits of each shard are staged, and
    they are joined to the final scan.

    A null text or field has no words, and texts are never truncated. Benchmark rows that share an
    ``item_id`` form one item, and a null id becomes the empty string. Documents are evaluated
    independently, so null ids and duplicate rows are allowed. Other columns pass through unless a
    result column overwrites them. An empty benchmark matches nothing, and an empty corpus returns
    no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    passage = F.explode(
        F.array(*(F.col(name).cast("string") for name in fields))
    ).alias("passage")
    passages = stage(
        benchmark.select(item, passage).filter(F.isnotnull("passage")).distinct(),
        size=F.sum(
            F.octet_length("passage").cast("bigint") * window + F.octet_length("item")
        ),
    )
    num_shards = max(math.ceil((passages.metrics["size"] or 0) / automaton_bytes), 1)

    def make_scanner(shard: int) -> Callable[..., Column]:
        shard_df = passages.rows.filter(
            F.pmod(F.xxhash64("item", "passage"), F.lit(num_shards)) == shard
        )
        broadcast = docs.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in shard_df.collect()]
        )
        return partial(
            make_text_udf(_PassageScanner(broadcast, window).scan, _RESULT_SCHEMA),
            "text",
        )

    empty_matches = F.array().cast(_SPANS_SCHEMA), F.array().cast("array<string>")
    scans = (
        with_struct_fields(
            select_keyed_texts(docs), make_scanner(shard)(*empty_matches)
        )
        for shard in range(1, num_shards)
    )
    hits = [
        stage(scan.filter("n_hit > 0").select(*DOC_KEY, *_MATCH_FIELDS)).rows
        for scan in scans
    ]
    final_scanner = make_scanner(0)
    passages.folder.remove()
    if not hits:
        return with_struct_fields(docs, final_scanner(*empty_matches))
    merge_exprs = (F.flatten(F.collect_set(name)).alias(name) for name in _MATCH_FIELDS)
    prior_hits = union_in_batches(hits).groupBy(*DOC_KEY).agg(*merge_exprs)
    return join_document_annotations(
        docs,
        prior_hits,
        lambda annotation: final_scanner(*(annotation[name] for name in _MATCH_FIELDS)),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the documents, unchanged, in which ``find_contamination`` finds no match."""
    is_clean = F.col("n_hit") == 0
    return filter_documents(
        docs, lambda df: find_contamination(df, benchmark, **options), is_clean
    )


def _normalize_texts(texts: Texts) -> tuple[str, ByteRanges, np.ndarray]:
    """Return the normalised text, the original word ranges and the offsets of the separators.

    The normalised text has one space on each side of every word, and one character per byte.
    """
    words = texts.words(ALPHANUMERIC)
    keep_mask = texts.marks(ALPHANUMERIC).copy()
    keep_mask[0] = keep_mask[words.ends] = True
    normalized = np.frombuffer(texts.raw.translate(_NORMALIZATION_TABLE), np.uint8)[
        keep_mask
    ]
    return (
        normalized.tobytes().decode("latin-1"),
        words,
        counts_to_offsets(words.ends - words.starts + 1),
    )


class _PassageScanner:
    """Scans texts for broadcast passages. The much larger automaton is built inside the task."""

    def __init__(self, passages: Broadcast, window: int):
        self.passages = passages
        self.window = window

    @cached_property
    def _windows(self) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
        """The automaton, which yields n-gram ids, and each n-gram's word count and item ids."""
        passages = self.passages.value
        normalized, words, separators = _normalize_texts(
            Texts([text.encode() for _, text in passages])
        )
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        widths = []
        ngram_items = []
        for (item, _), offset, count in zip(
            passages, words.bounds, words.counts, strict=False
        ):
            width = min(self.window, count)
            for start in range(offset, offset + count - width + 1) if count else ():
                pattern = normalized[separators[start] : separators[start + width] + 1]
                if pattern not in automaton:
                    automaton.add_word(pattern, len(ngram_items))
                    widths.append(width)
                    ngram_items.append(set())
                ngram_items[automaton.get(pattern)].add(item)
        automaton.make_automaton()
        return automaton, np.array(widths, np.int64), ngram_items

    def scan(
        self, texts: Texts, spans: pa.ListArray, item_ids: pa.ListArray
    ) -> pa.StructArray:
        """Scan the texts and merge the hits with the spans and item ids from earlier scans."""
        automaton, widths, ngram_items = self._windows
        normalized, words, separators = _normalize_texts(texts)
        hits = automaton.iter(normalized) if ngram_items else ()
        match_ends, ngram_ids = np.fromiter(hits, (np.int64, 2)).T
        end_word = np.searchsorted(separators, match_ends)
        text_idx = np.searchsorted(words.bounds, end_word) - 1
        end_word -= words.bounds[text_idx]
        within_text = end_word >= widths[ngram_ids]
        text_idx = text_idx[within_text]
        end_word = end_word[within_text]
        ngram_ids = ngram_ids[within_text]

        matched_items = [set(prior_ids or ()) for prior_ids in item_ids.to_pylist()]
        for pair in np.unique(text_idx << 32 | ngram_ids).tolist():
            matched_items[pair >> 32] |= ngram_items[pair & 0xFFFFFFFF]

        prior_spans = flatten_struct_lists(spans, "first_word", "end_word")
        new_spans = text_idx, end_word - widths[ngram_ids], end_word
        text_idx, first_word, end_word = merge_ranges(
            *map(np.concatenate, zip(prior_spans, new_spans, strict=True))
        )
        word_offsets = words.bounds[text_idx]
        byte_bounds = np.array(
            [
                words.starts[word_offsets + first_word],
                words.ends[word_offsets + end_word - 1],
            ]
        )
        start, end = texts.code_points(text_idx, byte_bounds)
        merged_spans = make_struct_array(
            start=start, end=end, first_word=first_word, end_word=end_word
        )
        return make_struct_array(
            n_words=words.counts,
            n_hit=np.bincount(text_idx, end_word - first_word, len(texts)).astype(
                np.int64
            ),
            hit_spans=group_into_lists(text_idx, merged_spans, len(texts)),
            item_ids=pa.array(map(sorted, matched_items), pa.list_(pa.string())),
        )
