"""Deduplicate passages by hashing sliding windows of sentences.

Only fingerprints and sentence indices are matched across the corpus. Texts are shuffled at most
once, to join them with the ranges to remove.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.common.arrays import (
    flatten_struct_lists,
    hash_ngrams,
    group_into_lists,
    merge_ranges,
    mix64,
    make_struct_array,
)
from plumbline.llm.common.documents import join_document_annotations
from plumbline.llm.common.occurrences import (
    find_previously_seen_ranges,
    make_occurrences,
)
from plumbline.llm.common.texts import (
    ByteRanges,
    Texts,
    byte_class,
    iter_text_chunks,
    make_text_udf,
)

_SENTENCE_TERMINATORS = np.frombuffer(byte_class(b".!?"), bool)
_CLOSING_PUNCTUATION = np.frombuffer(byte_class(b"\"')]"), bool)

_RESULT_SCHEMA = """text string, n_sentences bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, end: bigint>>"""


def remove_repeated_sentences(
    docs: DataFrame,
    span_sentences: int = 3,
    min_words: int = 0,
    long_words: int | None = None,
) -> DataFrame:
    """Remove every sentence that belongs to a previously seen span.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` with an optional
    closing quote or bracket. A span is ``span_sentences`` consecutive sentences of a text, or fewer
    if they contain at least ``long_words`` words. Spans are compared by a 64-bit hash of their
    sentences' exact bytes, and occurrences are ordered by ``doc_id``, then position. Duplicate
    ranges shorter than ``min_words`` words are kept, since very short sentences repeat by chance.

    A duplicate passage may start or end mid-sentence, so a shorter run of sentences also forms a
    span when padded to ``long_words`` words with the end of the previous sentence or the start of
    the next. Only the complete sentences of such a span are removed.

    Each row is returned with its deduplicated ``text``, ``n_sentences``, ``n_removed`` and
    ``removed_spans`` (code point offsets into the original). Null texts stay null and, like empty
    texts, have no sentences. Long texts are not truncated. Null ids sort last, texts sharing an id
    are ordered by hash, and rows with the same id and text count as one document and get the same
    result. Other columns pass through unless an output column overwrites them. Empty input returns
    an empty DataFrame.
    """
    if span_sentences < 1:
        raise ValueError("a span needs at least one sentence")
    duplicate_ranges = find_previously_seen_ranges(
        docs, partial(_fingerprint_spans, width=span_sentences, long_words=long_words)
    )
    remove_udf = make_text_udf(
        partial(_remove_sentences, min_words=min_words), _RESULT_SCHEMA
    )
    return join_document_annotations(
        docs,
        duplicate_ranges,
        lambda annotation: remove_udf("text", annotation["ranges"]),
    )


def _split_sentences(texts: Texts, words: ByteRanges) -> tuple[ByteRanges, np.ndarray]:
    """Return sentence byte ranges and the word offsets of their boundaries, including the end."""
    last_byte_offsets = words.ends - 1
    # is_boundary[i] is true if a sentence ends before word i.
    is_boundary = np.append(
        True,
        _SENTENCE_TERMINATORS[
            texts.data[
                last_byte_offsets - _CLOSING_PUNCTUATION[texts.data[last_byte_offsets]]
            ]
        ],
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    bounds = np.flatnonzero(is_boundary)
    return texts.pieces(words.starts[bounds[:-1]], words.ends[bounds[1:] - 1]), bounds


def _fingerprint_spans(
    column: pa.Array, width: int, long_words: int | None
) -> Iterator[np.ndarray]:
    for rows, texts in iter_text_chunks(column):
        words = texts.words()
        sentences, word_offsets = _split_sentences(texts, words)
        hashes = texts.hashes(sentences.starts, sentences.ends)
        for length in range(1 if long_words else width, width + 1):
            text_indices, start_sentence = sentences.runs(length)
            span_hashes = hash_ngrams(hashes, length)[start_sentence]
            start = start_sentence - sentences.bounds[text_indices]
            occurrences = make_occurrences(
                rows.start + text_indices, span_hashes, start, start + length
            )
            if length == width:
                yield occurrences
                continue
            start_word = word_offsets[start_sentence]
            end_word = word_offsets[start_sentence + length]
            pad_length = long_words - (end_word - start_word)
            yield occurrences[pad_length <= 0]

            prev_length = (
                start_word
                - word_offsets[
                    np.maximum(start_sentence - 1, sentences.bounds[text_indices])
                ]
            )
            next_length = (
                word_offsets[
                    np.minimum(
                        start_sentence + length + 1, sentences.bounds[text_indices + 1]
                    )
                ]
                - end_word
            )
            # Salt the padding hash by side so it differs from that of a sentence with the same words.
            for side, available, pad_start in (
                1,
                prev_length,
                start_word - pad_length,
            ), (2, next_length, end_word):
                can_pad = (pad_length > 0) & (pad_length <= available)
                pad_ranges = (
                    words.starts[pad_start[can_pad]],
                    words.ends[(pad_start + pad_length - 1)[can_pad]],
                )
                padded = occurrences[can_pad]
                padded["fingerprint"] ^= mix64(texts.hashes(*pad_ranges) + side).view(
                    np.int64
                )
                yield padded


def _remove_sentences(
    texts: Texts, ranges: pa.ListArray, min_words: int
) -> pa.StructArray:
    sentences, word_offsets = _split_sentences(texts, texts.words())
    text_indices, start_sentence, end_sentence = merge_ranges(
        *flatten_struct_lists(ranges, "start", "end")
    )
    start_sentence = start_sentence + sentences.bounds[text_indices]
    end_sentence = end_sentence + sentences.bounds[text_indices]
    has_min_words = (
        word_offsets[end_sentence] - word_offsets[start_sentence] >= min_words
    )
    text_indices = text_indices[has_min_words]
    start_sentence = start_sentence[has_min_words]
    end_sentence = end_sentence[has_min_words]
    starts = sentences.starts[start_sentence]
    ends = sentences.ends[end_sentence - 1]

    byte_ranges = np.column_stack([starts, ends]) - texts.starts[text_indices, None]
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    deduplicated = list(texts.items)
    for i in np.unique(text_indices):
        deduplicated[i] = _remove_ranges(
            deduplicated[i], byte_ranges[bounds[i] : bounds[i + 1]]
        )

    start, end = texts.code_points(text_indices, np.array([starts, ends]))
    return make_struct_array(
        text=pa.array(deduplicated, pa.binary(), mask=texts.missing).view(pa.string()),
        n_sentences=sentences.counts,
        n_removed=np.bincount(
            text_indices, end_sentence - start_sentence, len(texts)
        ).astype(np.int64),
        removed_spans=group_into_lists(
            text_indices, make_struct_array(start=start, end=end), len(texts)
        ),
    )


def _remove_ranges(text: bytes, byte_ranges: np.ndarray) -> bytes:
    """Remove byte ranges, keeping the whitespace from whichever side has more line breaks."""
    offsets = [0, *byte_ranges.ravel().tolist(), len(text)]
    parts = [
        text[start:end] for start, end in zip(offsets[0::2], offsets[1::2], strict=True)
    ]
    output = []
    for part in filter(bytes.strip, parts):
        if output:
            previous = output.pop()
            separators = (
                previous[len(previous.rstrip()) :],
                part[: len(part) - len(part.lstrip())],
            )
            output += previous.rstrip(), max(
                separators, key=lambda sep: sep.count(b"\n")
            )
        output.append(part.lstrip())
    return b"".join(output).rstrip()
