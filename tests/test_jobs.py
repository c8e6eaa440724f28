from datetime import date
from pathlib import Path

import pytest

from plumbline.operators.profile import profile_tables
from plumbline.operators.suite import evaluate_suite
from plumbline.plans import build, profiling, reporting
from plumbline.plans.loads import gate_daily_loads, profile_new_days
from plumbline.plans.monitoring import monitor
from plumbline.plans.profiling import begin_profile, continue_profile, run_profile
from plumbline.queries import shop
from plumbline.queries import suites as shop_suites
from plumbline.queries.suites_sql import PROFILE_AND_GENERATE
from plumbline.relations import ForeignKey, Relation
from plumbline.schemas import PROFILE
from plumbline.sources.findings_csv import read_findings, write_findings
from plumbline.sources.store import Store
from plumbline.sources.warehouse import DataFrameWarehouse
from tests.building import (
    day,
    raw_findings_df,
    make_raw_finding,
    single_column_df,
    make_rule,
    suite,
    table,
)
from tests.comparing import assert_matches_sql, assert_rows


class SpyWarehouse(DataFrameWarehouse):
    """Warehouse that records table reads and raises ``OSError`` for tables listed in ``down``."""

    def __init__(self, tables, down=()):
        super().__init__(tables)
        self.down, self.opened = set(down), []

    def read(self, name):
        if name in self.down:
            raise OSError(f"{name} is unreadable")
        self.opened.append(name)
        return super().read(name)


def make_numeric_tables(**row_counts: int):
    return {
        name: single_column_df("n int", range(count))
        for name, count in row_counts.items()
    }


def test_rerun_overwrites_only_its_own_rows(store):
    run_profile(DataFrameWarehouse(make_numeric_tables(a=1)), store, day(1))
    run_profile(DataFrameWarehouse(make_numeric_tables(a=2, b=2)), store, day(2))
    rerun_df = run_profile(DataFrameWarehouse(make_numeric_tables(a=3)), store, day(2))
    columns = ["table_name", "row_count", "profiled_at"]
    assert_rows(rerun_df.select(columns), [("a", 3, day(2))])
    assert_rows(
        store.history.read().select(columns),
        [("a", 1, day(1)), ("a", 3, day(2)), ("b", 2, day(2))],
    )


def test_unreadable_table_or_empty_schema_records_no_run(store):
    with pytest.raises(OSError):
        run_profile(
            SpyWarehouse(make_numeric_tables(a=1, b=1), down=["b"]), store, day(1)
        )
    empty_df = run_profile(DataFrameWarehouse({}), store, day(2))
    assert empty_df.columns == PROFILE.names and empty_df.isEmpty()
    assert store.history.runs() == []


def test_large_schema_is_profiled_in_batches(store, monkeypatch):
    monkeypatch.setattr(profiling, "TABLES_PER_QUERY", 2)
    stored_df = run_profile(
        DataFrameWarehouse(make_numeric_tables(a=1, b=2, c=3)), store, day(1)
    )
    assert_rows(
        stored_df.select("table_name", "row_count"), [("a", 1), ("b", 2), ("c", 3)]
    )


def test_interrupted_run_stays_uncommitted_and_resumes_with_original_timestamp(
    spark, store
):
    tables = make_numeric_tables(a=1, b=0, c=3, d=4)
    failing_warehouse = SpyWarehouse(tables, down=["c"])
    begin_profile(failing_warehouse, store, day(1))
    assert not continue_profile(failing_warehouse, store, max_tables=1)
    with pytest.raises(OSError):
        continue_profile(failing_warehouse, store)
    assert store.history.runs() == []

    restarted_warehouse = SpyWarehouse(tables)
    reopened_store = Store(spark, store.folder)
    begin_profile(restarted_warehouse, reopened_store, day(2))
    assert continue_profile(restarted_warehouse, reopened_store)
    assert restarted_warehouse.opened == ["c"] and store.history.runs() == [day(1)]
    assert_rows(store.history.read().drop("profiled_at"), profile_tables(tables))

    begin_profile(restarted_warehouse, store, day(3), exclude="b,c,d")
    assert continue_profile(restarted_warehouse, store) and store.history.runs() == [
        day(1),
        day(3),
    ]


def test_monitoring_fails_only_when_drift_is_detected(store):
    assert monitor(DataFrameWarehouse(make_numeric_tables(a=10)), store, day(1)).passed
    outcome = monitor(DataFrameWarehouse(make_numeric_tables(a=20)), store, day(2))
    assert not outcome.passed
    assert_rows(
        outcome.rows.select("check_type", "metric"), [("row_count_anomaly", 100.0)]
    )
    assert monitor(DataFrameWarehouse(make_numeric_tables(a=10)), store, day(1)).passed
    assert store.history.read().count() == 2


def test_report_checks_foreign_keys_to_excluded_tables_and_allows_later_rule_generation(
    spark, store
):
    relations = [
        Relation("orders", foreign_keys=(ForeignKey("n", "staging_people", "n"),))
    ]
    warehouse = DataFrameWarehouse(
        make_numeric_tables(orders=5, staging_people=3), relations
    )
    report = reporting.profile_and_report(warehouse, store, day(1), exclude="staging_*")
    assert list(warehouse.tables_and_targets("staging_*")) == [
        "orders",
        "staging_people",
    ]
    assert (report.table_count, report.column_count) == (1, 1)
    assert_rows(
        read_findings(spark, store.findings_csv).select(
            "category", "current_value", "detected_at"
        ),
        [("fk_mismatch", "2", "2025-03-01T00:00:00Z")],
    )
    rules_df = reporting.generate_from_saved_profiles(Store(spark, store.folder))
    assert_rows(rules_df.select("rule_kind"), [("unique",), ("not_null",)])


def test_no_suite_is_generated_when_profiling_fails(store):
    with pytest.raises(OSError):
        reporting.profile_and_generate(
            SpyWarehouse(make_numeric_tables(a=1), down=["a"]), store, day(1)
        )
    assert not Path(store.suite).exists()


def test_build_resumes_after_last_completed_step(spark, store, monkeypatch):
    write_findings(
        raw_findings_df(make_raw_finding("1"), make_raw_finding("2")),
        store.findings_csv,
    )
    current_warehouse = SpyWarehouse(make_numeric_tables(t=20))
    runs = {
        day(1): DataFrameWarehouse(make_numeric_tables(t=10)),
        day(2): current_warehouse,
    }
    build_args = (
        store,
        runs,
        store.findings_csv,
        suite(make_rule("unique", "n")),
        make_numeric_tables(t=20),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(build, "check_stored_run", lambda *_: 1 / 0)
        build.build_and_test(*build_args)

    for _ in range(2):
        outcome = build.build_and_test(*build_args)
        assert not outcome.passed and current_warehouse.opened == ["t"]
        assert_rows(
            outcome.rows,
            [
                ("findings", 2, "built"),
                ("history", 2, "built"),
                ("baseline", 1, "built"),
                ("drift", 1, "fail"),
                ("suite", 0, "pass"),
            ],
        )
    assert_rows(
        spark.sql("SELECT row_count, profiled_at FROM dq_baseline"), [(10, day(1))]
    )


def test_backfill_build_checks_its_own_run_without_findings_file(store, views):
    for day_number in (1, 8, 9):
        run_profile(
            DataFrameWarehouse(make_numeric_tables(t=10)), store, day(day_number)
        )
    runs = {day(2): DataFrameWarehouse(make_numeric_tables(t=100))}
    outcome = build.build_and_test(
        store, runs, store.findings_csv, suite(), make_numeric_tables(t=100)
    )
    assert_rows(
        outcome.rows.filter("step IN ('findings', 'drift')"),
        [("findings", 0, "built"), ("drift", 1, "fail")],
    )


def test_dropping_all_tables_fails_with_schema_drift(store):
    populated_warehouse = DataFrameWarehouse(make_numeric_tables(a=5))
    empty_warehouse = DataFrameWarehouse({})
    assert monitor(populated_warehouse, store, day(1)).passed
    outcome = monitor(empty_warehouse, store, day(2))
    assert not outcome.passed
    assert_rows(
        outcome.rows.select("table_name", "check_type"), [("a", "schema_drift")]
    )

    reporting.profile_and_report(populated_warehouse, store, day(1))
    findings_df = reporting.profile_and_report(empty_warehouse, store, day(2)).findings
    assert_rows(
        findings_df.select("detail", "detected_at"), [("column_removed", day(2))]
    )


def test_views_refresh_after_each_run_across_sessions_and_jobs(spark, store, views):
    dashboard_session = spark.newSession()

    def get_row_counts(view: str) -> list[int]:
        return sorted(
            row.row_count
            for row in dashboard_session.sql(f"FROM {views}.{view}").collect()
        )

    assert get_row_counts("dq_profile_history") == get_row_counts("dq_baseline") == []
    baselines = []
    for day_number in (1, 4, 3, 3, 5):
        run_profile(
            DataFrameWarehouse(make_numeric_tables(t=day_number)),
            Store(spark, store.folder),
            day(day_number),
        )
        baselines.append(get_row_counts("dq_baseline"))
        assert dashboard_session.table(f"{views}.dq_baseline").schema == PROFILE
    assert baselines == [[], [1], [3], [3], [4]] and get_row_counts(
        "dq_profile_history"
    ) == [1, 3, 4, 5]


def test_rules_from_sampled_run_pass_on_source_tables(spark, store, shop_folder):
    warehouse = shop.load_live_warehouse(spark, shop_folder)
    rules_df = reporting.profile_and_generate(
        warehouse, store, day(1), sample=0.1
    ).rules
    value_rules_df = rules_df.filter(
        "rule_kind IN ('not_null', 'accepted_values') AND column_name <> 'id'"
    )
    assert {
        row.status
        for row in evaluate_suite(value_rules_df, warehouse.tables()).collect()
    } == {"pass"}

    non_outlier_filter = "rule_kind <> 'outliers'"
    estimated_df = shop_suites.quick_run(spark, shop_folder)
    exact_sql = f"SELECT * FROM ({PROFILE_AND_GENERATE}) WHERE {non_outlier_filter}"
    assert_matches_sql(estimated_df.filter(non_outlier_filter), exact_sql, shop_folder)
    assert estimated_df.filter("p25 < p75 AND sampled_rows > 0").count() > 2


def _loads(*rows: tuple):
    return table("loaded_at timestamp_ntz, note string", rows)


def test_incremental_profiling_skips_stored_days(tmp_path):
    def profile_daily_counts(loads_df) -> dict[int, int]:
        stored_df = profile_new_days(loads_df, "loaded_at", str(tmp_path)).filter(
            "column_name = 'note'"
        )
        return {row.load_day.day: row.row_count for row in stored_df.collect()}

    assert profile_daily_counts(_loads((day(2), "a"), (day(5, 23, 59), "a"))) == {
        2: 1,
        5: 1,
    }
    twice_daily_df = _loads(
        *[(day(n, hour), "a") for n in range(1, 7) for hour in (0, 23)]
    )
    assert profile_daily_counts(twice_daily_df) == {1: 2, 2: 1, 3: 2, 4: 2, 5: 1, 6: 2}
    written_paths = sorted(tmp_path.iterdir())
    profile_daily_counts(twice_daily_df)
    assert sorted(tmp_path.iterdir()) == written_paths


def test_gate_publishes_or_quarantines_entire_days(spark, store, views):
    notes = {
        1: ["a"] * 9 + [None],
        3: ["a"] * 6 + [None] * 4,
        4: [""] * 5,
        9: ["a"] * 6,
    }
    loads_df = _loads(*((day(n), note) for n in notes for note in notes[n]))
    for _ in range(2):
        result = gate_daily_loads(loads_df, "loaded_at", store, never_empty=["note"])
    assert_rows(
        result.verdicts,
        [
            (date(2025, 3, 1), 10, [], True),
            (date(2025, 3, 3), 10, ["null_drift:note"], False),
            (date(2025, 3, 4), 5, ["empty_strings:note", "row_count"], False),
            (date(2025, 3, 9), 6, [], True),
        ],
    )
    for status, days in {"published": "(1, 9)", "held": "(3, 4)"}.items():
        for stored_df in (
            getattr(result, status),
            spark.table(f"{views}.dq_{status}_loads"),
        ):
            assert_rows(stored_df, loads_df.filter(f"day(date(loaded_at)) IN {days}"))


def test_gate_writes_one_file_per_new_changed_or_reclassified_day(store):
    def run_gate(row_counts: dict[int, int]) -> tuple[list[str], list[int], list[int]]:
        """Run the quality gate and return the days written, published and quarantined."""
        existing_files = set(Path(store.folder).glob("*_loads/*/*/*.parquet"))
        loads_df = _loads(
            *((day(n), str(i)) for n, count in row_counts.items() for i in range(count))
        )
        result = gate_daily_loads(loads_df.repartition(8), "loaded_at", store)
        new_files = (
            set(Path(store.folder).glob("*_loads/*/*/*.parquet")) - existing_files
        )
        assert_rows(result.published.union(result.held), loads_df)
        outputs = (df.collect() for df in (result.published, result.held))
        days = (sorted({row.loaded_at.day for row in rows}) for rows in outputs)
        return sorted(file.parent.name[-1] for file in new_files), *days

    assert run_gate({1: 10, 2: 5, 3: 10}) == (["1", "2", "3"], [1], [2, 3])
    assert run_gate({1: 10, 2: 5, 3: 10, 4: 10}) == (["4"], [1, 4], [2, 3])
    assert run_gate({1: 10, 2: 10, 3: 10, 4: 10}) == (["2", "3"], [1, 2, 3, 4], [])


def test_gate_revalidates_day_with_same_row_count_when_marked_reloaded(store):
    def run_gate(note: str, **options):
        loads_df = _loads((day(1), "a"), (day(2), note))
        return gate_daily_loads(
            loads_df, "loaded_at", store, never_empty=["note"], **options
        )

    assert_rows(run_gate("").held, [(day(2), "")])
    corrected = run_gate("b", reloaded=[date(2025, 3, 2)])
    assert_rows(corrected.published, [(day(1), "a"), (day(2), "b")])
    assert corrected.held.isEmpty()
