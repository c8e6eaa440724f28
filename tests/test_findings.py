import csv
from itertools import product
from pathlib import Path

from plumbline.operators import findings
from plumbline.operators.detection import value_findings
from plumbline.plans.findings import load_findings, upsert_issues
from plumbline.schemas import FINDINGS_AS_TEXT
from plumbline.sources.findings_csv import read_findings, write_findings
from tests.building import day, raw_findings_df, make_raw_finding, table
from tests.comparing import assert_rows

# Synthetic strings chosen to stress CSV quoting, escaping and parsing.
CSV_EDGE_CASES = [*'",\\\n\r \t#é\0', '""', 'a"b', '\\"', "\r\n", "NULL"]


def test_csv_round_trip_is_exact(spark, store):
    texts = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(CSV_EDGE_CASES, repeat=size)
    ]
    texts += ["x" * 2_000_000, "finding_id", "\N{BYTE ORDER MARK}a"]
    write_findings(raw_findings_df(make_raw_finding("overwritten")), store.findings_csv)
    raw_df = raw_findings_df(
        *(dict.fromkeys(FINDINGS_AS_TEXT.names, text) for text in texts)
    )
    write_findings(raw_df, store.findings_csv)
    assert_rows(read_findings(spark, store.findings_csv), raw_df)


def test_other_tools_can_read_the_csv(store):
    raw_df = raw_findings_df(
        make_raw_finding("1", 9, message='say "hi",\nbye', detail="", column_name=None)
    )
    write_findings(findings.parse_findings(raw_df).coalesce(1), store.findings_csv)
    (path,) = Path(store.findings_csv).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        (row,) = csv.DictReader(file)
    assert list(row) == FINDINGS_AS_TEXT.names
    assert (row["message"], row["detail"], row["column_name"]) == (
        'say "hi",\nbye',
        "",
        "",
    )
    assert row["detected_at"] == "2025-03-09T00:00:00Z"


def test_reads_csv_written_by_another_tool(spark, tmp_path):
    path = tmp_path / "delivered.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, FINDINGS_AS_TEXT.names, quoting=csv.QUOTE_ALL)
        writer.writeheader()
        writer.writerow(make_raw_finding("1", message="two\nlines"))
    actual_df = read_findings(spark, str(path)).select(
        "message", "detail", "detected_at"
    )
    assert_rows(actual_df, [("two\nlines", None, "2025-03-01T00:00:00Z")])


def test_load_findings_filters_sorts_and_quarantines(store):
    raw_df = raw_findings_df(
        make_raw_finding("low", severity="LOW"),
        make_raw_finding("medium", severity="MEDIUM", table_name="a"),
        make_raw_finding("padded", severity=" HIGH"),
        make_raw_finding("whole table", column_name=""),
        make_raw_finding("undated", detected_at=""),
        make_raw_finding("unreadable", detected_at="yesterday"),
    )
    write_findings(raw_df, store.findings_csv)

    def load_finding_ids(min_severity: str) -> list[str]:
        stored_df = load_findings(store.findings_csv, store, min_severity)
        return [row.finding_id for row in stored_df.collect()]

    assert load_finding_ids("anything") == [
        "undated",
        "whole table",
        "medium",
        "low",
        "padded",
    ]
    assert load_finding_ids("MEDIUM") == ["undated", "whole table", "medium"]
    assert load_finding_ids("HIGH") == ["undated", "whole table"]
    rejected_df = store.read("rejected_findings")
    assert_rows(
        rejected_df.select("finding_id", "detected_at"), [("unreadable", "yesterday")]
    )


def test_report_positions_are_consecutive_with_duplicates(any_size):
    sorted_findings = [
        make_raw_finding("9", table_name="Z"),
        *[make_raw_finding("5", table_name="a")] * 40,
        make_raw_finding("1", table_name=None),
        make_raw_finding("2", severity="LOW"),
        make_raw_finding("3", severity=None),
        make_raw_finding("4", severity="high"),
    ]
    report_df = findings.findings_report(raw_findings_df(*reversed(sorted_findings)))
    assert_rows(
        report_df.select("report_position", "finding_id"),
        enumerate((finding["finding_id"] for finding in sorted_findings), start=1),
    )


def test_rollup_includes_total_for_empty_input():
    empty_df = findings.parse_timestamped_findings(
        raw_findings_df(make_raw_finding("1", detected_at="never"))
    )
    assert_rows(
        findings.findings_rollup(empty_df), [("total", None, None, None, 0, 0, 0, 0, 0)]
    )


def test_rollup_distinguishes_null_keys_from_subtotals():
    raw_df = raw_findings_df(
        *[make_raw_finding("1", table_name="", category=None, severity="?")] * 2
    )
    rollup_df = findings.findings_rollup(findings.parse_timestamped_findings(raw_df))
    assert_rows(
        rollup_df.select("group_level", "other_count"),
        [("category", 1), ("table", 1), ("day", 1), ("total", 1)],
    )


def test_upsert_issues_is_order_independent_and_idempotent(store):
    runs_by_issue = {"new": [3], "ongoing": [2, 3], "reopened": [1, 3], None: [1, 2]}

    def upsert_runs(*runs: int):
        raw_findings = [
            make_raw_finding(
                f"{name}{run}{suffix}",
                run,
                column_name=name,
                severity=["?", "MEDIUM", "LOW"][-run],
            )
            for name, issue_runs in runs_by_issue.items()
            for run in set(issue_runs) & set(runs)
            for suffix in "ab"
        ]
        issues_df = upsert_issues(
            findings.parse_timestamped_findings(raw_findings_df(*raw_findings)), store
        )
        return issues_df.drop("table_name", "category")

    expected = [
        ("new", day(3), day(3), 1, None, "new"),
        ("ongoing", day(2), day(3), 2, "MEDIUM", "ongoing"),
        ("reopened", day(1), day(3), 2, "LOW", "reopened"),
        (None, day(1), day(2), 2, "MEDIUM", "resolved"),
    ]
    assert upsert_runs().isEmpty()
    upsert_runs(1)
    assert_rows(
        upsert_runs(3).select("state"),
        [("new",), ("new",), ("ongoing",), ("resolved",)],
    )
    assert_rows(upsert_runs(2), expected)
    assert_rows(upsert_runs(3), expected)


def test_outliers_malformed_text_and_stale_dates_become_findings():
    rows = [(n, f"user{n}@example.com", day(1), day(9)) for n in range(19)]
    rows = table(
        "n int, email string, stale timestamp_ntz, fresh timestamp_ntz",
        [*rows, (900, "nobody", day(2), day(9))],
    )
    findings_df = value_findings({"t": rows}, as_of=day(10))
    assert_rows(
        findings_df.select("column_name", "category", "severity", "current_value"),
        [
            ("n", "outliers", "LOW", "1"),
            ("email", "pattern", "LOW", "1"),
            ("stale", "freshness", "MEDIUM", "192"),
        ],
    )
