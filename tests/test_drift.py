import pytest

from plumbline.functions.conditions import Thresholds
from plumbline.operators import drift, runs, timeline
from plumbline.operators.detection import detect_findings
from tests.building import NAN, day, history, make_column_profile
from tests.comparing import assert_rows


def _make_drift_history(metric: str, cases: dict[str, tuple], **overrides):
    """Build a history of single-column tables; `cases` maps each table to its `metric` value per run."""
    return history(
        *(
            make_column_profile(run, table_name=name, **{metric: value}, **overrides)
            for name, values in cases.items()
            for run, value in enumerate(values, start=1)
        )
    )


def test_current_and_baseline_are_ranked_across_tables():
    history_df = history(
        make_column_profile(1),
        make_column_profile(2),
        make_column_profile(3, table_name="u"),
        make_column_profile(4, table_name="u"),
    )
    assert_rows(
        runs.latest_profile(history_df).select("table_name", "profiled_at"),
        [("u", day(4))],
    )
    assert_rows(
        runs.baseline_profile(history_df).select("table_name", "profiled_at"),
        [("u", day(3))],
    )
    assert_rows(
        runs.baseline_per_table(history_df).select(
            "table_name", "profiled_at", "current_at"
        ),
        [("t", day(1), day(2)), ("u", day(3), day(4))],
    )


def test_table_row_count_uses_first_column_in_code_point_order():
    history_df = history(
        make_column_profile(1, "a", row_count=1),
        make_column_profile(1, "Z", row_count=2),
        make_column_profile(1, "é", row_count=3),
    )
    assert_rows(runs.table_row_counts(history_df), [("t", day(1), 2, 3)])


def test_append_profile_is_idempotent():
    history_df = history(
        make_column_profile(1), make_column_profile(2), make_column_profile(2, "d")
    )
    profile_df = history(make_column_profile(2, row_count=7), make_column_profile(3))
    upserted_df = runs.append_profile(history_df, profile_df)
    assert_rows(
        upserted_df,
        history(
            make_column_profile(1),
            make_column_profile(2, "d"),
            make_column_profile(2, row_count=7),
            make_column_profile(3),
        ),
    )
    assert_rows(runs.append_profile(upserted_df, profile_df), upserted_df)


def test_null_drift_thresholds_are_exclusive_and_exact():
    cases = {
        "just triple": (0.7, 2.1),
        "from zero": (0.0, 50.0),
        "on the floor": (0.1, 1.0),
        "unknown": (None, 50.0),
        "over": (0.7, 2.11),
        "half": (0.4, 1.3),
    }
    drift_df = drift.null_drift(_make_drift_history("null_pct", cases))
    assert_rows(
        drift_df.select("table_name", "multiplier"), [("over", 3.0), ("half", 3.3)]
    )


def test_row_count_change_at_threshold_is_not_flagged():
    cases = {
        "up": (100, 130),
        "down": (100, 70),
        "from nothing": (0, 5),
        "barely": (10**12, 13 * 10**11 + 1),
        "half": (2_000, 1_399),
    }
    anomalies_df = drift.row_count_anomaly(_make_drift_history("row_count", cases))
    assert_rows(
        anomalies_df.select("table_name", "change_pct"),
        [("barely", 30.0), ("half", -30.1)],
    )


def test_only_check_all_uses_unrounded_empty_string_rate():
    history_df = history(
        make_column_profile(1, row_count=100_000, empty_string_count=30_004)
    )
    assert drift.check_empty_string_rate(history_df).isEmpty()
    assert_rows(
        drift.check_all(history_df).select("check_type", "metric"),
        [("empty_strings", 30.0)],
    )


def test_range_drift_treats_nan_as_largest_value():
    cases = {
        "rose": (5.0, NAN),
        "stayed": (NAN, NAN),
        "fell": (NAN, 5.0),
        "new": (None, 5.0),
    }
    drift_df = drift.range_drift(_make_drift_history("max_value", cases))
    assert_rows(
        drift_df.select("table_name", "min_fell", "max_rose"), [("rose", False, True)]
    )


def test_profiling_is_stale_after_more_than_48_hour_boundaries():
    history_df = history(make_column_profile(1, profiled_at=day(1, 0, 59)))
    assert drift.check_profile_freshness(history_df, day(3, 0, 59)).isEmpty()
    assert_rows(
        drift.check_profile_freshness(history_df, day(3, 1)),
        [(day(1, 0, 59), day(3, 1), 49)],
    )
    assert drift.check_profile_freshness(history(), day(3)).isEmpty()


@pytest.mark.parametrize("run_count", [0, 1, 2])
def test_no_drift_without_baseline_or_between_identical_runs(run_count):
    history_df = history(
        *(
            make_column_profile(run + 1, null_count=9, null_pct=9.0)
            for run in range(run_count)
        )
    )
    checks = [
        drift.check_all,
        drift.schema_drift,
        drift.range_drift,
        drift.uniqueness_lost,
    ]
    for check in [*checks, timeline.drift_backfill, detect_findings]:
        assert check(history_df).isEmpty()


@pytest.fixture
def broken():
    return history(
        make_column_profile(1, "nulls", null_pct=0.5),
        make_column_profile(1, "gone"),
        make_column_profile(1, "retyped"),
        make_column_profile(2, "nulls", row_count=50, null_pct=5.0),
        make_column_profile(
            2, "retyped", row_count=50, data_type="text", empty_string_count=20
        ),
        make_column_profile(2, "added", row_count=50, null_count=50),
    )


def test_check_all_reports_each_failure_once(broken):
    assert_rows(
        drift.check_all(broken).select(
            "column_name", "check_type", "metric", "message"
        ),
        [
            ("nulls", "null_drift", 10.0, "Nulls went from 0.50% to 5.00%"),
            (None, "row_count_anomaly", -50.0, "The table's size moved by -50.0%"),
            ("retyped", "empty_strings", 40.0, "40.0% of the values are empty strings"),
            ("retyped", "schema_drift", None, "This int column is now text"),
            ("gone", "schema_drift", None, "This int column is now gone"),
        ],
    )


def test_check_all_applies_custom_thresholds(broken):
    lenient_thresholds = Thresholds(
        null_multiplier=10, row_change_pct=50, empty_pct=40.5
    )
    assert_rows(
        drift.check_all(broken, lenient_thresholds).select("check_type"),
        [("schema_drift",)] * 2,
    )


def test_findings_have_severities_and_deterministic_ids(broken):
    findings_df = detect_findings(broken)
    assert_rows(
        findings_df.select(
            "column_name", "category", "severity", "current_value", "baseline_value"
        ),
        [
            ("nulls", "null_anomaly", "HIGH", "5.00", "0.50"),
            (None, "row_count", "MEDIUM", "50", "100"),
            ("retyped", "empty_strings", "MEDIUM", "40.00", None),
            ("retyped", "schema_change", "HIGH", "text", "int"),
            ("gone", "schema_change", "HIGH", None, "int"),
            ("added", "schema_change", "LOW", "int", None),
            ("added", "all_null", "LOW", "50", None),
        ],
    )
    assert findings_df.select("finding_id").distinct().count() == 7
    assert_rows(detect_findings(broken.repartition(3)), findings_df)


def test_failure_streak_ends_when_column_passes_or_is_missing():
    all_null_profiles = [
        make_column_profile(run, null_count=100) for run in (1, 2, 4, 6, 9)
    ]
    history_df = history(
        *all_null_profiles,
        make_column_profile(3),
        make_column_profile(5, table_name="other"),
    )
    assert_rows(
        timeline.failure_streaks(history_df).drop(
            "table_name", "column_name", "check_type"
        ),
        [
            (day(1), day(2), 2, False),
            (day(4), day(4), 1, False),
            (day(6), day(9), 2, True),
        ],
    )


def test_schema_versions_skip_runs_where_table_is_missing():
    types_by_run = {1: "int", 3: "int", 4: "text", 6: "text"}
    profiles = [
        make_column_profile(run, data_type=data_type)
        for run, data_type in types_by_run.items()
    ]
    history_df = history(
        *profiles,
        make_column_profile(2, table_name="other"),
        make_column_profile(5, "another"),
    )
    assert_rows(
        timeline.schema_versions(history_df).filter(
            "table_name = 't' AND column_name = 'c'"
        ),
        [
            ("t", "c", 1, "int", day(1), day(4), "type_changed"),
            ("t", "c", 2, "text", day(4), day(5), "column_removed"),
            ("t", "c", 3, "text", day(6), None, None),
        ],
    )


def test_coverage_counts_missed_runs_not_calendar_days():
    history_df = history(
        make_column_profile(1),
        make_column_profile(2),
        make_column_profile(2, table_name="u"),
        make_column_profile(9, table_name="u"),
    )
    assert_rows(
        timeline.profile_coverage(history_df),
        [("t", day(1), day(2), 2, 1, 168, True), ("u", day(2), day(9), 2, 0, 0, False)],
    )


def test_sweep_lists_thresholds_without_alerts():
    counts_df = timeline.threshold_sweep(history()).select(
        "alert_count", "tables_alerted"
    )
    assert_rows(counts_df, [(0, 0)] * 12)


def test_schema_drift_detects_and_filters_by_change_type():
    history_df = history(
        make_column_profile(1),
        make_column_profile(2),
        make_column_profile(1, "old"),
        make_column_profile(2, "new"),
    )
    history_df = history_df.union(
        history(
            make_column_profile(1, "wider"),
            make_column_profile(2, "wider", data_type="bigint"),
        )
    )
    changes = [
        ("t", "new", "column_added", None, "int"),
        ("t", "old", "column_removed", "int", None),
        ("t", "wider", "type_changed", "int", "bigint"),
    ]
    assert_rows(drift.schema_drift(history_df), changes)
    for change in changes:
        assert_rows(drift.schema_drift(history_df, [change[2]]), [change])


def test_all_null_columns_report_last_populated_run():
    cases = {
        "emptied": (0, 99, 100),
        "never": (100, 100, 100),
        "filled": (100, 100, 99),
    }
    history_df = _make_drift_history("null_count", cases).union(
        history(make_column_profile(3, row_count=0))
    )
    assert_rows(
        drift.find_all_null_columns(history_df),
        [("emptied", "c", 100, day(2)), ("never", "c", 100, None)],
    )


def test_uniqueness_lost_flags_only_previously_unique_columns():
    history_df = _make_drift_history(
        "distinct_count", {"lost": (100, 97), "kept": (100, 100), "never": (99, 50)}
    )
    assert_rows(drift.uniqueness_lost(history_df), [("lost", "c", 100, 97, 3)])


def test_backfill_and_sweep_compare_consecutive_runs():
    history_df = _make_drift_history("null_pct", {"a": (1.0, 4.0, 10.0)})
    history_df = history_df.union(
        _make_drift_history("row_count", {"b": (100, 125, 50)})
    )
    assert_rows(
        timeline.drift_backfill(history_df).select(
            "profiled_at", "table_name", "check_type", "metric"
        ),
        [(day(2), "a", "null_drift", 4.0), (day(3), "b", "row_count_anomaly", -60.0)],
    )
    assert_rows(
        timeline.threshold_sweep(history_df, (2, 3, 4), (20, 25), (10,)),
        [("null_drift", 2, 2, 1), ("null_drift", 3, 1, 1), ("null_drift", 4, 0, 0)]
        + [("row_count_anomaly", 20, 2, 1), ("row_count_anomaly", 25, 1, 1)]
        + [("empty_strings", 10, 0, 0)],
    )


@pytest.fixture
def irregular():
    """Return a synthetic profile history with duplicate keys, null keys and a skipped run."""
    tables = {
        "copied": [make_column_profile(1, null_pct=1.0)] * 2
        + [make_column_profile(2, null_pct=5.0)] * 2
        + [make_column_profile(3)],
        "disputed": [make_column_profile(1, null_pct=pct) for pct in (5.0, 1.0, 5.0)]
        + [make_column_profile(2, null_pct=5.0), make_column_profile(3)],
        "emptied": [
            make_column_profile(1),
            make_column_profile(2),
            make_column_profile(2),
            make_column_profile(3, empty_string_count=40),
        ],
        "skipped": [
            make_column_profile(1, null_pct=1.0),
            make_column_profile(3, null_pct=9.0, row_count=500),
        ],
        "nameless": [
            make_column_profile(2, None, null_pct=1.0),
            make_column_profile(3, None, null_pct=9.0),
        ],
        None: [make_column_profile(2), make_column_profile(3)],
        "timeless": [make_column_profile(1, profiled_at=None, empty_string_count=60)],
    }
    return history(
        *(row | {"table_name": name} for name, rows in tables.items() for row in rows)
    )


def test_sweep_counts_all_duplicate_pairs_and_does_not_join_null_keys(
    irregular, any_size
):
    assert_rows(
        timeline.threshold_sweep(irregular, (3,), (30,), (50, 30, 40)),
        [
            ("null_drift", 3, 5, 2),
            ("row_count_anomaly", 30, 0, 0),
            ("empty_strings", 30, 3, 2),
        ]
        + [("empty_strings", 40, 1, 1), ("empty_strings", 50, 1, 1)],
    )


def test_sweep_allows_omitting_empty_string_thresholds(broken):
    assert_rows(
        timeline.threshold_sweep(broken, (3,), (30,), ()),
        [("null_drift", 3, 1, 1), ("row_count_anomaly", 30, 1, 1)],
    )


def test_backfill_checks_all_duplicate_rows_and_does_not_join_null_keys(
    irregular, any_size
):
    backfill_df = timeline.drift_backfill(irregular)
    assert_rows(
        backfill_df.select(
            "profiled_at", "table_name", "column_name", "check_type", "metric"
        ),
        [
            (day(2), "copied", "c", "null_drift", 5.0),
            (day(2), "disputed", "c", "null_drift", 5.0),
            (day(3), "emptied", "c", "empty_strings", 40.0),
            (day(2), "skipped", "c", "schema_drift", None),
            (day(3), "nameless", None, "schema_drift", None),
            (day(3), None, "c", "schema_drift", None),
            (None, "timeless", "c", "empty_strings", 60.0),
        ],
    )


def test_backfill_matches_check_all_with_strict_thresholds(broken):
    minor_drift = {"null_pct": 3.0, "row_count": 110, "empty_string_count": 9}
    history_df = broken.union(
        history(
            make_column_profile(1, null_pct=2.0), make_column_profile(2, **minor_drift)
        )
    )
    strict_thresholds = Thresholds(null_multiplier=1.2, row_change_pct=5, empty_pct=5)
    alerts = (
        timeline.drift_backfill(history_df, strict_thresholds)
        .drop("profiled_at")
        .collect()
    )
    assert len(alerts) == 8
    assert_rows(alerts, drift.check_all(history_df, strict_thresholds))
