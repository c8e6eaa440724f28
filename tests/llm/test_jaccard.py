import random
from fractions import Fraction

import pyarrow as pa
import pytest

from plumbline.frames import create_local_df
from plumbline.llm.common.texts import Texts
from plumbline.llm.jaccard import join
from plumbline.llm.jaccard.components import connected_components
from plumbline.llm.jaccard.join import (
    count_links,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from plumbline.llm.jaccard.segments import Similarity, allocate_probes, sign
from tests.comparing import assert_rows
from tests.llm.brute_force import (
    brute_force_clusters,
    brute_force_similar_pairs,
    find_connected_components,
)
from tests.llm.corpus import (
    documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Build near-threshold clusters, sliding windows, prefixes, and texts with a shared passage."""
    rng = random.Random(0)
    words = generate_text(0, 400).split()
    corpus = {
        replace_random_words(
            generate_text(i % 4, 30 + 25 * (i % 4)), i, rng.randint(0, 3)
        )
        for i in range(120)
    }
    corpus |= {" ".join(words[start : start + 60]) for start in range(100, 300, 4)}
    corpus |= {" ".join(words[340 : 340 + size]) for size in range(1, 40)}
    corpus |= {
        f"{generate_text(9, 50)} {generate_text(1000 + i, 1 + i)}" for i in range(30)
    }
    return dict(zip(rng.sample(range(1000), len(corpus)), sorted(corpus), strict=True))


@pytest.mark.parametrize("deletions", [False, True])
def test_smaller_set_finds_similar_pair_with_worst_case_probes(texts, deletions):
    rng = random.Random(1)
    similarity = Similarity(3, Fraction(3, 4))
    signatures = sign(
        Texts([text.encode() for text in texts.values()]), similarity, deletions
    )
    postings = dict(zip(texts, signatures.field("postings").to_pylist(), strict=True))
    sizes = dict(zip(texts, signatures.field("size").to_pylist(), strict=True))
    for pair in rng.sample(brute_force_similar_pairs(texts, 3, 75), 400):
        probe_id, target_id = sorted(pair, key=sizes.get)
        target_signatures = {posting["signature"] for posting in postings[target_id]}
        # Make the target's posting lists the most expensive so probes avoid them where possible.
        weighted_postings = [
            posting
            | {
                "length": 1 + 99 * (posting["signature"] in target_signatures),
                "head": 0,
            }
            for posting in postings[probe_id]
        ]
        (allocation,) = allocate_probes(
            pa.array([sizes[probe_id]]),
            pa.array([weighted_postings]),
            similarity,
            deletions,
        )
        assert any(
            entry["probes"] and entry["signature"] in target_signatures
            for entry in allocation.as_py()
        )


@pytest.mark.parametrize(("width", "percent", "block_rows"), [(4, 85, 256), (2, 80, 6)])
def test_clusters_match_brute_force(spark, texts, width, percent, block_rows):
    clusters_df = cluster_near_duplicates(
        documents_df(spark, texts), width, percent / 100, block_rows
    )
    assert_rows(clusters_df, brute_force_clusters(texts, width, percent))


def test_similar_pairs_match_brute_force(spark, texts, as_if_large):
    pairs_df = find_similar_pairs(
        documents_df(spark, texts), words=3, threshold=0.8, block_rows=10
    )
    assert_rows(pairs_df, brute_force_similar_pairs(texts, 3, 80))


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    base_text = generate_text(0, 200)
    tile_counts = []
    original_verify = join.verify

    def verify_spy(tiles_df, *args, **kwargs):
        tile_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args, **kwargs)

    monkeypatch.setattr(join, "verify", verify_spy)
    docs_df = documents_df(
        spark, {i: replace_random_words(base_text, i, 1) for i in range(600)}
    )
    assert (
        cluster_near_duplicates(docs_df, block_rows=20)
        .filter("component_id = 0")
        .count()
        == 600
    )
    assert sum(tile_counts) < 600 * 10


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(200, 260)),
    ]
    roots = connected_components(
        create_local_df(spark, [*edges, (5, 5)], "node long, other long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows(
        roots.rows, [(node, root) for node, root in expected.items() if node != root]
    )


EDGE_CASE_ROWS = [
    *((1, None), (2, None), (3, " \n"), (4, " \n")),
    *(
        (5, "a b c d"),
        (5, "a b c d"),
        (6, "A\tB  c d e"),
        (None, "a b c d"),
        (None, "É"),
        (7, "é"),
    ),
]


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    docs_df = documents_df(
        spark, [*EDGE_CASE_ROWS, (8, long_text), (9, long_text + " more")]
    )
    assert_rows(
        cluster_near_duplicates(
            with_conflicting_columns(docs_df), words=1, threshold=0.8
        ),
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 4, 5),
            (5, 4, 5),
            (6, 5, 5),
            (None, 4, 5),
        ]
        + [(None, 1, None), (7, 1, 7), (8, 300_000, 8), (9, 300_001, 8)],
    )
    assert cluster_near_duplicates(docs_df.limit(0)).count() == 0


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    docs_df = with_conflicting_columns(documents_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_near_duplicates(docs_df, words=1)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "node"),
        [(i, "own") for i in (1, 2, 3, 4, 5, None, 7)],
    )


def test_link_counts_include_exact_duplicates(spark):
    assert_rows(
        count_links(documents_df(spark, EDGE_CASE_ROWS), words=1),
        [
            (1, 0, 1),
            (2, 0, 1),
            (3, 0, 3),
            (4, 0, 3),
            (5, 3, 5),
            (5, 3, 5),
            (6, 3, 6),
            (None, 3, 5),
        ]
        + [(None, 0, None), (7, 0, 7)],
    )
