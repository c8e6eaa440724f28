"""Logistic regression over hashed word features."""

import string

import numpy as np
import pyarrow as pa

from plumbline.llm.common.arrays import (
    flatten_struct_lists,
    group_into_lists,
    mix64,
    make_struct_array,
    find_run_bounds,
)
from plumbline.llm.common.label_model import sigmoid
from plumbline.llm.common.texts import Texts

FEATURES_SCHEMA = "array<struct<slot: int, value: float>>"

# One weight per hash bucket, followed by the bias term.
_HASH_BITS = 18
NUM_FEATURES = 2**_HASH_BITS + 1

# Feature counts are divided by the word count plus this smoothing term, so a few unusual words
# cannot dominate the score of a short text.
_DAMPING_WORDS = 8

_STEPS, _RATE, _DECAY = 150, 0.3, 1e-6

# Word shapes map letters and digits to their character class and preserve punctuation.
_BYTE_SHAPE_TABLE = np.arange(256)
_BYTE_SHAPE_TABLE[128:] = _BYTE_SHAPE_TABLE[list(string.ascii_lowercase.encode())] = (
    ord("a")
)
_BYTE_SHAPE_TABLE[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_SHAPE_TABLE[list(string.digits.encode())] = ord("0")


def _hash_features(texts: Texts) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return each word's text index and three feature indices, and per-text normalisation factors.

    The features are the word itself, its shape, and whether it repeats one of the previous two.
    Such repeats have their word hash zeroed, so repeating a high-weight word cannot inflate a score.
    """
    words = texts.words()
    text_indices = words.owners
    hashes = texts.hashes(words.starts, words.ends)
    shape = (
        _BYTE_SHAPE_TABLE[texts.data[words.starts]] << 16
        | _BYTE_SHAPE_TABLE[texts.data[words.ends - 1]] << 8
    )
    word_keys = hashes + text_indices.view(np.uint64)
    repeat_distance = np.zeros(len(hashes), np.uint8)
    for distance in (2, 1):
        repeat_distance[distance:][
            word_keys[distance:] == word_keys[:-distance]
        ] = distance
    hashes[repeat_distance > 0] = 0
    feature_indices = [
        (hashed >> (64 - _HASH_BITS)).view(np.int64)
        for hashed in (hashes, mix64(shape), mix64(repeat_distance))
    ]
    return text_indices, feature_indices, 1 / (words.counts + _DAMPING_WORDS)


def extract_features(texts: Texts) -> pa.ListArray:
    """Convert each text to a sparse feature vector."""
    text_indices, feature_indices, norm_factors = _hash_features(texts)
    keys = np.sort(
        np.concatenate(
            [text_indices << _HASH_BITS | indices for indices in feature_indices]
        )
    )
    bounds = find_run_bounds(keys)
    text_indices, buckets = np.divmod(keys[bounds[:-1]], 2**_HASH_BITS)
    values = np.diff(bounds) * norm_factors[text_indices]
    entries = make_struct_array(
        slot=buckets.astype(np.int32), value=values.astype(np.float32)
    )
    return group_into_lists(text_indices, entries, len(texts))


def score(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """Return the probability that each text is prose, or 0 if it has no words."""
    text_indices, feature_indices, norm_factors = _hash_features(texts)
    weight_sums = np.bincount(
        text_indices, sum(weights[indices] for indices in feature_indices), len(texts)
    )
    has_words = np.bincount(text_indices, minlength=len(texts)) > 0
    return sigmoid(weight_sums * norm_factors + weights[-1]) * has_words


def train(vectors: pa.ListArray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit to soft labels with full-batch Adam and return the active feature indices and weights."""
    num_examples = len(labels)
    rows, feature_indices, values = flatten_struct_lists(vectors, "slot", "value")
    rows = np.append(rows, np.arange(num_examples))
    values = np.append(values, np.ones(num_examples))
    active_indices, columns = np.unique(
        np.append(feature_indices, np.full(num_examples, NUM_FEATURES - 1)),
        return_inverse=True,
    )

    weights, first_moment, second_moment = np.zeros((3, len(active_indices)))
    for step in range(1, _STEPS + 1):
        errors = sigmoid(np.bincount(rows, values * weights[columns])) - labels
        gradient = (
            np.bincount(columns, values * errors[rows]) / num_examples
            + _DECAY * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        # The epsilon keeps rare-word weights from updating as fast as those of common features.
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4
        weights -= _RATE * first_moment / (1 - 0.9**step) / scale
    return active_indices, weights
