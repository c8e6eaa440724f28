import json
from pathlib import Path

import pytest
from plumbline.operators.suggest import suggest_rules, suite_changes
from plumbline.operators.suite import evaluate_suite
from plumbline.plans.outcome import ChecksFailed
from plumbline.plans.reporting import NoProfileSaved, generate_suite
from plumbline.plans.validation import (
    quarantine_table,
    run_suite,
    store_failures,
    suggest_and_validate,
)
from plumbline.schemas import RULE_ARGUMENTS
from plumbline.sources.suite_files import read_suite
from plumbline.sources.warehouse import DataFrameWarehouse
from tests.building import (
    NAN,
    day,
    single_column_df,
    rich_history,
    make_rule,
    make_column_profile,
    suite,
    table,
)
from tests.comparing import assert_rows


def _make_categorical_stats(*values: str | None, **overrides) -> dict:
    value_counts = [{"value": value, "count": 9} for value in values]
    return {
        "distinct_count": 3,
        "distinct_pct": 3.0,
        "most_common_values": value_counts,
        **overrides,
    }


def test_suggests_rules_from_profile_statistics():
    not_null_rule = ("not_null",)
    key_rules = [("unique",), not_null_rule]
    foreign_key = {"is_foreign_key": True, "fk_target_table": "u"}
    cases = {
        "declared key": (
            {"is_primary_key": True, "null_count": 3, "p25": 1.0, "p75": 9.0},
            key_rules,
        ),
        "apparent key": (
            {"is_unique": True, **foreign_key, "fk_target_column": "id"},
            key_rules,
        ),
        "unique with nulls": ({"is_unique": True, "null_count": 1}, []),
        "no rows": ({"row_count": 0}, []),
        "drifting": ({"null_count": 3, "null_pct": 3.2}, [("null_drift", 0.1, 3.0)]),
        "few empties": (
            {"empty_string_pct": 2.0},
            [not_null_rule, ("empty_strings", 30.0)],
        ),
        "even empties": (
            {"empty_string_pct": 20.25},
            [not_null_rule, ("empty_strings", 40.0)],
        ),
        "many empties": (
            {"empty_string_pct": 80.75},
            [not_null_rule, ("empty_strings", 162.0)],
        ),
        "spread": (
            {"p25": 20.0, "p75": 100.0},
            [not_null_rule, ("outliers", -100.0, 220.0)],
        ),
        "flat": ({"p25": 5.0, "p75": 5.0}, [not_null_rule]),
        "child": (
            {**foreign_key, "fk_target_column": "id"},
            [not_null_rule, ("orphans", "u", "id")],
        ),
        "half a key": ({**foreign_key, "fk_target_column": ""}, [not_null_rule]),
        "category": (
            _make_categorical_stats("b", None, "a"),
            [not_null_rule, ("accepted_values", ["b", "a"])],
        ),
        "too many": (_make_categorical_stats("a", distinct_count=21), [not_null_rule]),
        "too varied": (_make_categorical_stats("a", distinct_pct=5.0), [not_null_rule]),
        "no values": (_make_categorical_stats(None), [not_null_rule]),
    }
    profile_df = rich_history(
        *(make_column_profile(2, name, **stats) for name, (stats, _) in cases.items())
    )
    rules_df = suggest_rules(
        profile_df,
        baseline=rich_history(make_column_profile(1, "drifting", null_pct=0.1)),
    )

    suggested = {name: [] for name in cases}
    for row in rules_df.orderBy("rule_order").collect():
        arguments = [
            row[name] for name in RULE_ARGUMENTS.names if row[name] is not None
        ]
        suggested[row.column_name].append((row.rule_kind, *arguments))
        assert row.rule_order == len(suggested[row.column_name])
    assert suggested == {name: expected for name, (_, expected) in cases.items()}


def test_suite_changes_ignores_order_of_accepted_values():
    profiles_df = rich_history(
        make_column_profile(1, "same", **_make_categorical_stats("a", "b")),
        make_column_profile(2, "same", **_make_categorical_stats("b", "a")),
        make_column_profile(1, "grown", **_make_categorical_stats("a")),
        make_column_profile(2, "grown", **_make_categorical_stats("a", "A")),
        make_column_profile(1, "old"),
        make_column_profile(2, "new"),
    )
    assert_rows(
        suite_changes(profiles_df).select("column_name", "change_type"),
        [("grown", "changed"), ("old", "removed"), ("new", "added")],
    )


def test_generate_suite_overwrites_file_with_one_line_per_rule_in_order(store):
    generate_suite(rich_history(make_column_profile(1, "stale")), store)
    generate_suite(
        rich_history(
            make_column_profile(2, "b", is_primary_key=True),
            make_column_profile(2, "a"),
        ),
        store,
    )
    files = sorted(Path(store.suite).glob("*.json"))
    rules = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert [(rule["column_name"], rule["rule_kind"]) for rule in rules] == [
        ("a", "not_null"),
        ("b", "unique"),
        ("b", "not_null"),
    ]
    assert rules[0].keys().isdisjoint(RULE_ARGUMENTS.names)


def test_generate_suite_writes_nothing_without_profile_or_rules(store):
    with pytest.raises(NoProfileSaved):
        generate_suite(rich_history(), store)
    assert generate_suite(
        rich_history(make_column_profile(1, null_count=1)), store
    ).isEmpty()
    assert not Path(store.suite).exists()


@pytest.fixture
def tables():
    rows = [(1, "a", 1.0), (1, "", NAN), (1, "", 99.0), (2, "b", 5.0), (3, None, None)]
    return {
        "t": table("c int, word string, x double", [*rows, (None, "a", 2.0)]),
        "u": single_column_df("id long", [2, 2, None]),
    }


def test_counts_failures_for_each_rule_kind(tables):
    cases = [
        (make_rule("unique"), 1),
        (make_rule("unique", "x"), 0),
        (make_rule("not_null"), 1),
        (make_rule("outliers", "x", lower_bound=1.0, upper_bound=5.0), 2),
        (make_rule("orphans", target_table="u", target_column="id"), 2),
        (make_rule("orphans", "word", target_table="u", target_column="id"), 3),
        (make_rule("accepted_values", accepted_values=["1", "02"]), 2),
        (make_rule("accepted_values", "word", accepted_values=[]), 3),
        (make_rule("null_drift", baseline_pct=5.55), 1),
        (make_rule("null_drift", baseline_pct=16.67, threshold_multiplier=1.0), 0),
        (make_rule("empty_strings", "word"), 1),
        (make_rule("empty_strings", "word", max_pct=40.0), 0),
    ]
    results_df = evaluate_suite(suite(*(rule for rule, _ in cases)), tables).orderBy(
        "rule_id"
    )
    assert [(row.failures, row.status) for row in results_df.collect()] == [
        (count, "fail" if count else "pass") for _, count in cases
    ]


def test_invalid_rule_is_reported_without_blocking_other_rules(tables, store):
    cases = [
        (make_rule("increasing"), "unknown kind of rule"),
        (make_rule("unique", table_name="gone"), "unknown table"),
        (make_rule("unique", "C"), "unknown column"),
        (make_rule("outliers", lower_bound=0.0), "upper_bound is missing"),
        (
            make_rule("outliers", "word", lower_bound=0.0, upper_bound=1.0),
            "column is not numeric",
        ),
        (make_rule("empty_strings"), "column is not text"),
        (
            make_rule("orphans", target_table="u", target_column="gone"),
            "unknown target",
        ),
        (make_rule("unique", "x"), None),
    ]
    outcome = run_suite(suite(*(rule for rule, _ in cases)), tables, store)
    assert [
        (row.status, row.defect) for row in outcome.rows.orderBy("rule_id").collect()
    ] == [("error" if error else "pass", error) for _, error in cases]
    with pytest.raises(ChecksFailed):
        outcome.raise_if_failed()


def test_handwritten_suite_allows_missing_ids_and_duplicate_rules(
    spark, tables, tmp_path
):
    rules = [
        make_rule("unique", "x"),
        make_rule("not_null"),
        make_rule("not_null"),
        {"column_name": "c"},
    ]
    path = tmp_path / "suite.json"
    path.write_text(
        "\n".join(json.dumps({"table_name": "t", **rule}) for rule in rules)
    )
    results_df = evaluate_suite(read_suite(spark, str(path)), tables)
    assert_rows(
        results_df.select("status"), [("pass",), ("fail",), ("fail",), ("error",)]
    )


def test_undefined_rates_pass(store):
    rules_df = suite(
        make_rule("null_drift", baseline_pct=0.0),
        make_rule("empty_strings"),
        make_rule("unique"),
    )
    assert run_suite(rules_df, {"t": single_column_df("c string", [])}, store).passed


def test_every_row_is_either_clean_or_quarantined_exactly_once(store, any_size):
    duplicate_rows = [(1, 9, "ok")] * 30
    other_rows = [
        (2, 9, "ok"),
        (3, None, None),
        (4, 7, "bad"),
        (None, 9, "ok"),
        (None, None, "ok"),
    ]
    tables = {
        "t": table("id int, owner int, state string", duplicate_rows + other_rows),
        "owners": single_column_df("id long", [9, 9, None]),
    }
    rules_df = suite(
        make_rule("unique", "id"),
        make_rule("not_null", "id"),
        make_rule("orphans", "owner", target_table="owners", target_column="id"),
        make_rule("accepted_values", "state", accepted_values=["ok"]),
        make_rule("accepted_values", "state", accepted_values=["ok", "fine"]),
        make_rule("null_drift", "owner", baseline_pct=0.0),
        make_rule("not_null", "gone"),
    )
    quarantine_table("t", tables, suite(), store)
    split = quarantine_table("t", tables, rules_df, store)
    assert_rows(split.clean, other_rows[:2])
    assert_rows(
        split.quarantined,
        [(*row, ["id:unique"]) for row in duplicate_rows]
        + [(*other_rows[2], ["owner:orphans", "state:accepted_values"])]
        + [(*row, ["id:not_null"]) for row in other_rows[3:]],
    )


def test_corrupt_file_affects_only_dependent_rules(spark, store, tmp_path):
    single_column_df("c int", [1]).write.parquet(f"{tmp_path}/bad")
    tables = {
        "t": single_column_df("c int", [1, 1, None]),
        "bad": spark.read.parquet(f"{tmp_path}/bad"),
    }
    for file in tmp_path.glob("bad/*.parquet"):
        file.write_bytes(b"corrupted on purpose for the test")
    rules_df = suite(
        make_rule("unique"),
        make_rule("orphans", target_table="t", target_column="c"),
        make_rule("orphans", table_name="bad", target_table="t", target_column="c"),
        make_rule("orphans", target_table="bad", target_column="c"),
        make_rule("not_null", table_name="bad"),
    )
    assert_rows(
        run_suite(rules_df, tables, store).rows.select("rule_id", "status"),
        enumerate(["fail", "pass", "error", "error", "error"], start=1),
    )
    failures_df = store_failures(rules_df, tables, store).rows
    assert_rows(
        failures_df.select("rule_id", "failing_value", "n_records"), [(1, "1", 2)]
    )
    assert_rows(store.read("rule_errors").select("rule_id"), [(3,), (4,), (5,)])


def test_failing_rows_values_and_rates_are_stored_until_resolved(store):
    rules_df = suite(
        make_rule("not_null"),
        make_rule("outliers", lower_bound=0.0, upper_bound=5.0),
        make_rule("null_drift", baseline_pct=0.7),
        make_rule("accepted_values", accepted_values=["1.0", "-1.0"]),
    )
    df = table(
        "id int, c double", [(1, None), (None, -1.0), (3, NAN), (3, NAN), (4, 1.0)]
    )
    outcome = store_failures(rules_df, {"t": df}, store)
    assert not outcome.passed
    assert_rows(
        outcome.rows.drop("table_name", "column_name", "rule_kind"),
        [
            (1, 1, None, None, None, 1, None, None),
            (2, None, None, -1.0, "below_lower_bound", 1, None, None),
            *[(2, 3, None, NAN, "above_upper_bound", 1, None, None)] * 2,
            (3, None, None, None, None, 1, 20.0, 2.1),
            (4, None, "NaN", None, None, 2, None, None),
        ],
    )
    assert store_failures(rules_df, {"t": df.filter("id = 4")}, store).passed
    assert store.read("rule_failures").isEmpty()


def test_rules_suggested_from_snapshot_detect_regressions(store):
    rows = [(n, "ab"[n % 2]) for n in range(100)]
    baseline_warehouse = DataFrameWarehouse({"t": table("id int, kind string", rows)})
    current_tables = {"t": table("id int, kind string", [*rows, (7, "c")])}
    outcome = suggest_and_validate(baseline_warehouse, day(1), current_tables, store)
    assert_rows(
        outcome.rows.filter("status <> 'pass'").select(
            "column_name", "rule_kind", "failures"
        ),
        [("id", "unique", 1), ("kind", "accepted_values", 1)],
    )


def test_creates_views_for_clean_and_quarantined_rows(spark, store, views):
    quarantine_table(
        "t",
        {"t": single_column_df("c int", [1, None])},
        suite(make_rule("not_null")),
        store,
    )
    assert_rows(spark.table(f"{views}.dq_clean_t"), [(1,)])
    assert_rows(spark.table(f"{views}.dq_quarantined_t"), [(None, ["c:not_null"])])
