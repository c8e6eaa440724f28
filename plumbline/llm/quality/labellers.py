"""Heuristic labellers that vote on text quality. They overlap, and none is assumed reliable."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.common.arrays import find_run_bounds
from plumbline.llm.common.texts import Texts, byte_class

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by at this are from
    der die das und ist nicht ein eine zu den mit von im für auf dem des sich
    le la les de du un une et est en que qui dans pour pas sur au avec
    el los las y es del por con para se no una su al lo como
""".split()

_SYMBOLS = byte_class(b"#$%&*|^~<>{}[]\\=_@")
_CAPITALS = byte_class(range(ord("A"), ord("Z") + 1))
_LETTERS = byte_class(
    value for value in range(256) if value > 127 or bytes([value]).isalpha()
)
_STOPS = byte_class(b".!?")
_EXCLAMATIONS = byte_class(b"!")


class Labeller(NamedTuple):
    """A threshold rule that votes +1 if its metric is in ``good`` and -1 outside ``tolerable``."""

    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int


# Labellers grouped by the category of low-quality text they detect.
LABELLER_FAMILIES = {
    "markup": (
        Labeller("symbol_share", good=(0, 0.03), tolerable=(0, 0.08), min_words=3),
        Labeller("letter_share", good=(0.88, 1), tolerable=(0.75, 1), min_words=20),
        Labeller("plain_words", good=(0.8, 1), tolerable=(0.65, 1), min_words=10),
    ),
    "shouting": (
        Labeller("capital_share", good=(0, 0.2), tolerable=(0, 0.4), min_words=3),
        Labeller("exclamations", good=(0, 0.1), tolerable=(0, 0.4), min_words=3),
    ),
    "lists": (
        Labeller("word_length", good=(3, 10), tolerable=(2.5, 15), min_words=20),
        Labeller(
            "sentence_ends", good=(0.02, 0.3), tolerable=(0.005, 0.6), min_words=60
        ),
        Labeller("stop_words", good=(0.08, 0.7), tolerable=(0.04, 0.85), min_words=20),
    ),
    "repetition": (
        Labeller("doubled_words", good=(0, 0.1), tolerable=(0, 0.4), min_words=5),
        Labeller("top_word", good=(0, 0.15), tolerable=(0, 0.3), min_words=20),
        Labeller("vocabulary", good=(0.8, 1), tolerable=(0.65, 1), min_words=5),
    ),
}
LABELLERS = [labeller for family in LABELLER_FAMILIES.values() for labeller in family]


def apply_labellers(texts: Texts) -> np.ndarray:
    """Return a (text, labeller) vote matrix: +1 for prose, -1 for low quality, 0 to abstain."""
    word_counts, metrics = _compute_text_metrics(texts)
    votes = np.zeros((len(texts), len(LABELLERS)), np.int8)
    for column, (name, good, tolerable, min_words) in enumerate(LABELLERS):
        value = metrics[name]
        has_min_words = word_counts >= min_words
        votes[has_min_words & (good[0] <= value) & (value <= good[1]), column] = 1
        votes[
            has_min_words & ((value < tolerable[0]) | (tolerable[1] < value)), column
        ] = -1
    return votes


def _compute_text_metrics(texts: Texts) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    words = texts.words()
    text_indices = words.owners
    word_counts = words.counts
    hashes = texts.lowered().hashes(words.starts, words.ends)
    non_space_bytes = np.bincount(text_indices, words.ends - words.starts, len(texts))

    def byte_fraction(class_table: bytes) -> np.ndarray:
        match_counts = np.add.reduceat(
            texts.marks(class_table), texts.starts, dtype=np.int32
        )
        return match_counts / np.maximum(non_space_bytes, 1)

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), words.bounds)
        ) / np.maximum(word_counts, 1)

    def is_in_class(class_table: bytes, positions: np.ndarray) -> np.ndarray:
        return np.frombuffer(class_table, bool).take(texts.data.take(positions))

    # Pack the text index into the high bits and the word hash into the low bits, so that sorting
    # groups identical words within each text.
    keys = text_indices << 40 | (hashes >> 24).view(np.int64)
    bounds = find_run_bounds(np.sort(keys))
    distinct_counts = np.diff(np.searchsorted(bounds, words.bounds))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices[bounds[:-1]], np.diff(bounds))

    penultimate_offsets = np.maximum(words.ends - 2, words.starts)
    return word_counts, {
        "symbol_share": byte_fraction(_SYMBOLS),
        "letter_share": byte_fraction(_LETTERS),
        "capital_share": byte_fraction(_CAPITALS),
        "word_length": non_space_bytes / np.maximum(word_counts, 1),
        "plain_words": word_fraction(
            is_in_class(_LETTERS, words.starts)
            & is_in_class(_LETTERS, penultimate_offsets)
        ),
        "exclamations": word_fraction(is_in_class(_EXCLAMATIONS, words.ends - 1)),
        "sentence_ends": word_fraction(is_in_class(_STOPS, words.ends - 1)),
        "stop_words": word_fraction(_is_stop_word(hashes)),
        "doubled_words": word_fraction(keys[1:] == keys[:-1]),
        "top_word": top_word_counts / np.maximum(word_counts, 1),
        # Herdan's C, which is much less sensitive to text length than the type-token ratio.
        "vocabulary": np.log(np.maximum(distinct_counts, 1))
        / np.log(np.maximum(word_counts, 2)),
    }


def _is_stop_word(hashes: np.ndarray) -> np.ndarray:
    stop_words = Texts([word.encode() for word in STOP_WORDS])
    mask = pc.is_in(
        hashes, pa.array(stop_words.hashes(stop_words.starts, stop_words.ends))
    )
    return mask.to_numpy(zero_copy_only=False)
