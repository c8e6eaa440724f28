import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.frames import create_local_df
from plumbline.llm.search import top_k as tiling
from plumbline.llm.search.max_score import IndexShard
from plumbline.llm.search.top_k import quantize_vector, search_top_k
from tests.comparing import assert_rows
from tests.llm.brute_force import brute_force_top_k
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "id bigint, terms array<struct<term: bigint, weight: bigint>>"


@pytest.mark.parametrize(
    ("vocabulary", "terms", "low", "high"),
    [(16, 16, -30, 30), (200, 8, 1, 9), (4, 2, -1, 1), (12, 6, -(10**8), 10**8)],
    ids=["dense", "sparse", "ties", "large weights"],
)
def test_matches_brute_force(spark, vocabulary, terms, low, high):
    rng = random.Random(0)
    vectors = {
        i: {
            term: rng.randint(low, high)
            for term in rng.sample(range(vocabulary), terms)
        }
        for i in range(300)
    }
    df = create_local_df(
        spark, [(i, list(v.items())) for i, v in vectors.items()], VECTORS_SCHEMA
    )
    result_df = search_top_k(
        df, df.filter("id % 10 = 0"), 7, True, 100 * terms, 15 * terms
    )
    assert_rows(result_df, brute_force_top_k(vectors, list(range(0, 300, 10)), 7))


def test_frequent_low_weight_term_is_probed_not_traversed(monkeypatch):
    row_ids = np.array([*range(1000), *range(0, 1000, 100)])
    terms = np.repeat([0, 1], [1000, 10])
    weights = np.repeat([1, 50], [1000, 10])
    shard = IndexShard(1000, row_ids, terms, weights, query_weight=2)
    traversed_terms = []
    original_traverse = shard.traverse
    monkeypatch.setattr(
        shard,
        "traverse",
        lambda t, f: traversed_terms.extend(t) or original_traverse(t, f),
    )
    top_ids, scores = shard.search(np.array([0, 1]), np.array([1, 1]), 3)
    assert (top_ids.tolist(), scores.tolist(), traversed_terms) == (
        [0, 100, 200],
        [51] * 3,
        [1],
    )


@pytest.mark.parametrize(("k", "blocks"), [(2, 1), (29, 3)])
def test_block_size_accounts_for_result_count(spark, monkeypatch, k, blocks):
    grid_shape, original_parts = [], tiling._parts
    monkeypatch.setattr(
        tiling,
        "_parts",
        lambda *a, **kw: grid_shape.append(original_parts(*a, **kw)) or grid_shape[-1],
    )
    vectors = {i: {0: i + 1} for i in range(10)}
    df = create_local_df(
        spark, [(i, list(v.items())) for i, v in vectors.items()], VECTORS_SCHEMA
    )
    result_df = search_top_k(df, df, k, exclude_own=True, block_postings=100)
    assert_rows(result_df, brute_force_top_k(vectors, list(vectors), k))
    assert grid_shape == [1, blocks]


def test_vectors_with_null_or_non_finite_values_quantize_to_null(spark):
    vectors = [[0.5, -0.01, 0.01], None, [1.0, None], [math.nan], [-math.inf], []]
    df = create_local_df(spark, enumerate(vectors), "id bigint, vector array<float>")
    assert_rows(
        df.select("id", quantize_vector(F.col("vector"), 64)),
        [(0, [(0, 32), (1, -1)]), (1, None), (2, None), (3, None), (4, None), (5, [])],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [(5, 2), (5, 1)]),
        (2, [(5, -1), None, (None, 3), (6, None)]),
        (3, []),
        (3, []),
    ]
    rows += [(None, [(5, 9)]), (4, None)]
    df = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    assert_rows(
        search_top_k(df, df.filter("id IN (1, 3, 4)"), 10),
        [
            (1, 1, 1, 9),
            (1, 2, 3, 0),
            (1, 3, 2, -3),
            (3, 1, 1, 0),
            (3, 2, 2, 0),
            (3, 3, 3, 0),
        ],
    )
    assert (
        search_top_k(df.limit(0), df, 3).count()
        == search_top_k(df, df.limit(0), 3).count()
        == 0
    )
    assert search_top_k(df.filter("id = 3"), df, 3, exclude_own=True).count() == 2
