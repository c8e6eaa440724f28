"""An inverted index of winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plumbline.llm.common.arrays import hash_ngrams
from plumbline.llm.common.texts import ALPHANUMERIC, ByteRanges, Texts
from plumbline.llm.licenses.templates import Template

# Any run of GRAM + WINDOW - 1 words that a text shares with a template contains a fingerprint.
GRAM, WINDOW = 3, 4

# How many words an alignment may drift from the diagonals on which fingerprints were found.
_MAX_DIAGONAL_DRIFT = 24
# A candidate must match at least 1/N of the fingerprints of its template, or of a quote from it.
_MIN_HIT_DIVISOR = 10
# Leading fingerprint bits that index the prefilter table, which cheaply rejects most n-grams.
_PREFILTER_BITS = 18


def hash_words(texts: Texts) -> tuple[ByteRanges, np.ndarray]:
    """Return word ranges and hashes, ignoring case, punctuation, comment markers and newlines."""
    words = texts.words(ALPHANUMERIC)
    return words, texts.lowered().hashes(words.starts, words.ends)


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1))


@dataclass(frozen=True)
class HashedTemplate:
    """A license template represented as word hashes."""

    license: str
    words: list[int]
    key_words: frozenset[int]
    fingerprints: int

    @property
    def drift(self) -> int:
        return min(_MAX_DIAGONAL_DRIFT, len(self.words) // 2)

    def fingerprints_in(self, num_words: int) -> float:
        """Return the expected number of fingerprints in a quote of ``num_words`` words."""
        return self.fingerprints * min(1, num_words / len(self.words))


class TemplateIndex:
    def __init__(self, templates: Sequence[Template]):
        self.wordings: list[HashedTemplate] = []
        self.postings: dict[int, list[tuple[int, int]]] = {}
        self.gram_sizes: set[int] = set()
        self.sieve = np.zeros(2**_PREFILTER_BITS, bool)
        for template in templates:
            self._add(template)

    def _add(self, template: Template) -> None:
        _, word_hashes = hash_words(Texts([template.text.encode()]))
        _, keyword_hashes = hash_words(Texts([template.key_words.encode()]))
        if not len(word_hashes):
            raise ValueError(f"a template of {template.license} has no words")
        size = min(GRAM, len(word_hashes))
        ngrams = hash_ngrams(word_hashes, size)
        # Keep every n-gram of a one-line notice, since one changed word invalidates most of them.
        positions = winnow(ngrams, WINDOW if len(ngrams) > WINDOW**2 else 1)
        for position, ngram in zip(
            positions.tolist(), ngrams[positions].tolist(), strict=True
        ):
            self.postings.setdefault(ngram, []).append((len(self.wordings), position))
        self.sieve[ngrams[positions] >> (64 - _PREFILTER_BITS)] = True
        self.gram_sizes.add(size)
        self.wordings.append(
            HashedTemplate(
                template.license,
                word_hashes.tolist(),
                frozenset(keyword_hashes.tolist()),
                len(positions),
            )
        )

    def candidates(
        self, words: ByteRanges, hashes: np.ndarray, quote_words: int
    ) -> Iterator[tuple[int, HashedTemplate, int, int]]:
        """Yield (text index, template, earliest start word, latest start word) for each candidate.

        A quote of ``quote_words`` words is enough, regardless of the template's length.
        """
        for (text_idx, template_idx), hits in sorted(self._hits(words, hashes).items()):
            template = self.wordings[template_idx]
            expected_hits = template.fingerprints_in(quote_words)
            bands = []
            for hit in sorted(hits):
                if not bands or hit[0] - bands[-1][0][0] > template.drift:
                    bands.append([])
                bands[-1].append(hit)
            for band in bands:
                if (
                    _MIN_HIT_DIVISOR * len({position for _, position in band})
                    >= expected_hits
                ):
                    yield text_idx, template, band[0][0] - template.drift, band[-1][
                        0
                    ] + template.drift

    def _hits(
        self, words: ByteRanges, hashes: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return each fingerprint hit's diagonal and template position, by text and template."""
        hits = defaultdict(list)
        for size in self.gram_sizes:
            ngrams = hash_ngrams(hashes, size)
            candidate_offsets = np.flatnonzero(
                self.sieve[(ngrams >> (64 - _PREFILTER_BITS)).view(np.int64)]
            )
            text_indices = np.searchsorted(words.bounds, candidate_offsets, "right") - 1
            for text_idx, offset in zip(
                text_indices.tolist(), candidate_offsets.tolist(), strict=True
            ):
                for template_idx, position in self.postings.get(
                    int(ngrams[offset]), ()
                ):
                    hits[text_idx, template_idx].append((offset - position, position))
        return hits
