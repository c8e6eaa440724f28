from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.llm.common.arrays import bounded_slices, merge_ranges
from plumbline.llm.common.expressions import prefix_sums
from plumbline.llm.common.label_model import LabelModel
from plumbline.llm.common.texts import Texts


def test_word_offsets_match_python_string_indices():
    strings = ["héllo  wörld\x0b𝄞x\n", "", " a", "\x00"]
    texts = Texts([*(string.encode() for string in strings), None])
    words = texts.words()
    starts, ends = texts.code_points(words.owners, np.array([words.starts, words.ends]))
    actual = [
        strings[i][start:end]
        for i, start, end in zip(words.owners, starts, ends, strict=True)
    ]
    assert actual == ["héllo", "wörld", "𝄞x", "a", "\x00"]
    assert words.counts.tolist() == [3, 0, 1, 1, 0]


def test_range_hashes_match_iff_bytes_are_equal():
    items = [
        b"a",
        b"a\0",
        b"a" * 8,
        b"a" * 9,
        b"a" * 8 + b"b" * 8,
        b"b" * 8 + b"a" * 8,
        b"",
    ]
    texts = Texts(items * 2)
    first, second = texts.hashes(texts.starts, texts.ends).reshape(2, -1)
    assert (first == second).all() and len(set(first)) == len(items)


def test_ranges_merge_only_within_same_group():
    ranges = np.array([(1, 5, 6), (0, 4, 9), (1, 0, 5), (0, 5, 6), (0, 10, 11)])
    assert np.column_stack(merge_ranges(*ranges.T)).tolist() == [
        [0, 4, 9],
        [0, 10, 11],
        [1, 0, 6],
    ]


def test_bounded_slices_cover_input_and_split_after_oversized_item():
    assert list(bounded_slices(np.array([2, 2, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_prefix_sums_handle_any_array_length(spark):
    lengths = [0, 1, 255, 256, 257, 700]
    numbers = F.slice(F.sequence(F.lit(1), F.lit(700)), 1, "length")
    lengths_df = spark.range(1).select(F.explode(F.lit(lengths)).alias("length"))
    for length, totals in lengths_df.select("length", prefix_sums(numbers)).collect():
        assert totals == list(accumulate(range(1, length + 1), initial=0))


@pytest.mark.parametrize("symmetric", [False, True])
def test_label_model_recovers_accuracies_without_ground_truth(symmetric):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = true_labels * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    initial_model = LabelModel(np.full(2, 0.5), np.full((2, 5), 0.7))
    model = initial_model.fitted(
        *np.unique(votes, axis=0, return_counts=True), symmetric
    )
    assert model.accuracies == pytest.approx(np.array([accuracies] * 2), abs=0.03)
