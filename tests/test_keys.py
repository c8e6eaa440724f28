import random
from collections import Counter
from itertools import combinations, count

import pytest

from plumbline.operators import graphs
from plumbline.operators.discovery import discover_foreign_keys
from plumbline.operators.integrity import orphan_cascade, reference_chains
from plumbline.operators.keys import audit_keys
from plumbline.queries.shop import read
from plumbline.relations import ForeignKey, Relation
from tests.building import single_column_df, table
from tests.comparing import assert_rows


def test_audits_column_that_is_both_primary_and_foreign_key(spark):
    tables = {
        "t": single_column_df("id int", [1, 1, 1, 2, None]),
        "u": single_column_df("id long", [1, 1, 2]),
    }
    tables["empty"] = tables["u"].limit(0)
    relations = [
        Relation("t", "id", (ForeignKey("id", "u", "id"),)),
        Relation("empty", "id"),
    ]
    assert_rows(
        audit_keys(spark, relations, tables.get),
        [
            ("t", "id", "primary", 5, 1, 1, 3, False),
            ("t", "id", "foreign", 5, 1, 0, 0, True),
            ("empty", "id", "primary", 0, 0, 0, 0, True),
        ],
    )


def test_discovers_foreign_keys_at_95_percent_containment_in_wide_table(spark):
    child_df = spark.range(80).selectExpr(
        *(f"0 AS filler_{i}" for i in range(70)),
        "smallint(id div 2 - 2) AS just_enough",
        "id div 2 - 3 AS too_few",
        "id div 4 AS category",
    )
    tables = {
        "words": single_column_df("w string", ["1"]),
        "child": child_df,
        "parent": spark.range(100),
    }
    assert_rows(
        discover_foreign_keys(tables),
        [("child", "just_enough", "parent", "id", 40, 38, 95.0)],
    )


def _brute_force_minimal_keys(df) -> list[tuple]:
    names = sorted(df.columns)
    distinct_rows = {
        tuple("NaN" if r[n] != r[n] else r[n] for n in names) for r in df.collect()
    }
    columns = dict(zip(names, zip(*distinct_rows), strict=True))
    keys = []
    for candidate in (
        subset for size in (1, 2, 3) for subset in combinations(names, size)
    ):
        is_minimal = not any(set(key) <= set(candidate) for key in keys)
        if is_minimal and len(set(zip(*map(columns.get, candidate)))) == len(
            distinct_rows
        ):
            keys.append(candidate)
    return [(",".join(key), len(key)) for key in keys]


def _make_guarded_join(columns: set[str], join):
    def guarded_join(left, right, *args, **kwargs):
        assert not columns <= {*left.columns, *right.columns}
        return join(left, right, *args, **kwargs)

    return guarded_join


def _generate_parent_links(seed: int) -> list[tuple]:
    """Generate (id, parent) edges for graph tests.

    Covers a hub, chains, cycles with tails, duplicate and null ids, and missing parents.
    """
    rng = random.Random(seed)
    ids = rng.sample(range(1000), 200)
    chain = ids[:20]
    cycle = ids[20:31]
    tail = sorted(ids[31:40])
    other_ids = ids[40:]
    return [
        *zip(chain, [*chain[1:], -1], strict=True),
        *zip(cycle, [*cycle[1:], cycle[0]], strict=True),
        *zip([-9, *tail], [*tail, cycle[3]], strict=True),
        *(
            (node, rng.choice([chain[9], rng.choice([*ids, None, -2])]))
            for node in other_ids
        ),
        *((node, rng.choice([*chain, None])) for node in rng.sample(other_ids, 40)),
        *[
            (2000, 2000),
            (2001, None),
            (None, -1),
            (None, chain[0]),
            (None, None),
            (chain[-1], -1),
        ],
    ]


def _brute_force_traversal(edges: list[tuple]) -> list[tuple]:
    nodes = {node for node, _ in edges} - {None}
    parents = {
        n: min({p for m, p in edges if m == n} - {None}, default=None) for n in nodes
    }
    results = []
    for start in nodes:
        path = [start]
        while parents.get(path[-1]) is not None and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if parents.get(path[-1]) is not None:
            results.append(
                (start, "loop", min(path[path.index(parents[path[-1]]) :]), None)
            )
        else:
            outcome = "rooted" if path[-1] in nodes else "orphaned"
            results.append((start, outcome, path[-1], len(path) - 1))
    return results


def test_reference_chains_match_brute_force_traversal(any_size):
    edges = _generate_parent_links(seed=4)
    chains_df = reference_chains(table("id long, parent long", edges), "id", "parent")
    assert_rows(chains_df, _brute_force_traversal(edges))


def _brute_force_cascade(tables, relations) -> list[tuple]:
    remaining = {name: df.collect() for name, df in tables.items()}
    removed = Counter()
    for iteration in count(1):
        ids = {
            name: {row.id for row in rows} | {None} for name, rows in remaining.items()
        }
        previous_total = removed.total()
        for relation in relations:
            rows, remaining[relation.name] = remaining[relation.name], []
            for row in rows:
                if all(
                    row[key.column] in ids[key.target_table]
                    for key in relation.foreign_keys
                ):
                    remaining[relation.name].append(row)
                else:
                    removed[relation.name, row.id, iteration] += 1
        if removed.total() == previous_total:
            return [(*key, row_count) for key, row_count in removed.items()]


def test_orphan_cascade_matches_brute_force_deletion(any_size):
    rng = random.Random(5)
    people = _generate_parent_links(seed=5)
    owners = [node for node, _ in people] + [-5]
    orders = [(rng.choice([None, *range(80)]), rng.choice(owners)) for _ in range(150)]
    notes = [
        (n, rng.choice([None, *range(90)]), rng.choice(owners)) for n in range(150)
    ]
    tables = {
        "people": table("id long, parent long", people),
        "orders": table("id long, owner long", orders),
        "notes": table("id long, about long, author long", notes),
    }
    note_keys = (
        ForeignKey("about", "orders", "id"),
        ForeignKey("author", "people", "id"),
    )
    relations = [
        Relation("notes", "id", note_keys),
        Relation("orders", "id", (ForeignKey("owner", "people", "id"),)),
        Relation("people", "id", (ForeignKey("parent", "people", "id"),)),
    ]
    assert_rows(
        orphan_cascade(tables, relations), _brute_force_cascade(tables, relations)
    )


def test_orphan_cascade_rejects_foreign_key_with_unknown_target():
    with pytest.raises(ValueError, match="does not point to a given primary key"):
        orphan_cascade(
            {}, [Relation("t", "id", (ForeignKey("owner", "unknown", "id"),))]
        )


def test_nearest_sources_match_breadth_first_search(any_size):
    edges = [edge for edge in _generate_parent_links(seed=6) if None not in edge]
    sources = [-1, -2, edges[22][0], edges[27][0], edges[50][0], 5000]
    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = [
            (frontier[target], node) for node, target in edges if target in frontier
        ]
        candidates_desc = sorted(candidates, reverse=True)
        frontier = {
            n: (d + 1, source) for (d, source), n in candidates_desc if n not in visited
        }
        visited = visited | frontier

    actual_df = graphs.find_nearest_sources(
        table("node long, target long", edges), single_column_df("node long", sources)
    )
    assert_rows(actual_df, [(node, *nearest) for node, nearest in visited.items()])


def test_long_chains_take_logarithmically_many_steps(spark, monkeypatch):
    step_counter = count()
    original_stage = graphs.stage

    def counted_stage(df, **metrics):
        assert next(step_counter) < 3 * 13
        return original_stage(df, **metrics)

    monkeypatch.setattr(graphs, "stage", counted_stage)
    edges_df = spark.range(1, 1001).selectExpr(
        "id AS node", "id - 1 AS target", "id - 1 AS parent"
    )
    source_df = single_column_df("node long", [0])
    assert (
        graphs.resolve_parent_chains(edges_df)
        .filter("depth = node AND end = 0")
        .count()
        == 1000
    )
    assert (
        graphs.find_longest_paths(edges_df, source_df).filter("distance = node").count()
        == 1001
    )

    hub_edges_df = spark.range(-1, 1001).selectExpr("id AS node", "-1L AS target")
    cyclic_df = edges_df.drop("parent").unionByName(hub_edges_df)
    assert (
        graphs.find_nearest_sources(cyclic_df, source_df)
        .filter("distance = node")
        .count()
        == 1001
    )
