import random
from collections import Counter

import numpy as np
import pytest

from plumbline.frames import create_local_df
from plumbline.llm.mixing import draws
from plumbline.llm.mixing.mix import mix_sources
from tests.comparing import assert_rows
from tests.llm.brute_force import brute_force_mixture_targets
from tests.llm.corpus import with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents whose tokens have the form ``<doc_id>:<position>``."""
    rng = random.Random(0)
    sources = rng.choices(["a", "B", "é", None, "z"], [10, 1, 3, 2, 1], k=200)
    texts = (
        " ".join(f"{i}:{n}" for n in range(rng.randint(0, 70))) for i in range(200)
    )
    return create_local_df(
        spark, zip(range(200), texts, sources, strict=True), DOCUMENTS_SCHEMA
    )


def test_permutations_are_bijective_and_depend_on_key():
    for size in (1, 2, 5, 64, 1000):
        indices, sizes = np.arange(size), np.full(size, size)
        perm_a, perm_b = (
            draws.permute(indices, sizes, np.full(size, k, np.uint64)) for k in (1, 99)
        )
        assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert (perm_a == perm_b).mean() < 0.02 and abs(
        np.corrcoef(perm_a, indices)[0, 1]
    ) < 0.1


def test_capped_multinomial_reaches_sample_size_without_exceeding_caps():
    rng = np.random.default_rng(0)
    caps = np.array([1, 0, 300, 100])
    counts = np.array(
        [draws.sample_capped_multinomial(caps, 200, rng) for _ in range(300)]
    )
    assert (counts.sum(axis=1) == 200).all() and (counts <= caps).all()
    assert counts[:, 2].mean() == pytest.approx(150, abs=2) and counts[:, 2].std() > 3


def test_blocks_meet_targets_and_match_reported_usage(docs, monkeypatch, as_if_large):
    monkeypatch.setattr(draws, "FAN_OUT", 4)
    mix = mix_sources(docs, (3, 1, 2), volume=1.5, block_tokens=16, shard_blocks=50)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()

    sizes = {row.source: row.source_size for row in usage}
    targets = brute_force_mixture_targets(
        sizes, {"B": 3, "a": 1, "z": 2, "é": 3, None: 1}, 1.5, 2
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    tokens_per_source = Counter(block.source for block in blocks for _ in block.tokens)
    assert tokens_per_source == pytest.approx(targets, abs=0.5)

    tokens = [token for block in blocks for token in block.tokens]
    assert max(Counter(tokens).values()) == 2
    tokens_per_doc = Counter(int(token.split(":")[0]) for token in tokens)
    assert {row.doc_id: row.taken for row in usage} == {
        i: tokens_per_doc[i] for i in range(200)
    }

    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.tokens) != 16 for block in blocks) <= 2 * len(sizes)
    assert len({block.source for block in blocks if block.shard == 3}) > 2
    for block in blocks:
        assert block.doc_ids == list(
            dict.fromkeys(int(t.split(":")[0]) for t in block.tokens)
        )


def test_mix_depends_on_seed_but_not_partitioning(docs, configure):
    def collect_blocks(df, seed):
        mix = mix_sources(df, {"a": 1, None: 1}, volume=0.3, block_tokens=16, seed=seed)
        return sorted(mix.blocks().collect())

    baseline = collect_blocks(docs, 1)
    configure("spark.sql.shuffle.partitions", "9")
    assert baseline == collect_blocks(docs.repartition(5), 1) != collect_blocks(docs, 2)
    assert {block.source for block in baseline} == {"a", None}


def test_packs_pretokenized_ids_unchanged(spark):
    rows = [(1, "a", [5, 6, 7]), (2, "a", None)]
    docs_df = create_local_df(spark, rows, "doc_id int, source string, ids array<int>")
    mix = mix_sources(
        docs_df, [1], block_tokens=2, content="ids", tokenize=lambda ids: ids
    )
    assert_rows(mix.blocks().select("tokens"), [([5, 6],), ([7],)])


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (2, "a b", None), (2, "a b", None)]
    rows += [(None, "w " * 300_000, "y"), (3, "", "y")]
    docs_df = with_conflicting_columns(create_local_df(spark, rows, DOCUMENTS_SCHEMA))
    mix = mix_sources(docs_df, [1], volume=5)
    assert_rows(
        mix.usage().drop("source"),
        [(1, 0, 0, 0.0, 0), (2, 2, 4, 8.0, 4)] * 2
        + [(None, 300_000, 300_000, 600_000.0, 600_000), (3, 0, 300_000, 600_000.0, 0)],
    )
    assert mix.blocks().selectExpr("sum(size(tokens))").first()[0] == 600_008
    empty_mix = mix_sources(docs_df.limit(0), [1])
    assert empty_mix.usage().count() == empty_mix.blocks().count() == 0
