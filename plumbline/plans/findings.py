"""Maintain the findings and issues tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.folders import Folder
from plumbline.frames import create_empty_df
from plumbline.functions.conditions import DEFAULT_THRESHOLDS, Thresholds
from plumbline.operators.detection import detect_findings
from plumbline.operators.findings import (
    LOW,
    findings_by_severity,
    merge_issues,
    has_invalid_timestamp,
    get_issue_occurrences,
    parse_findings,
    severity_sort_order,
)
from plumbline.operators.ranking import sort_rows
from plumbline.schemas import FINDINGS_AS_TEXT, ISSUES, ISSUE_OCCURRENCES
from plumbline.sources.findings_csv import read_findings
from plumbline.sources.history import RunTable
from plumbline.sources.store import Store
from plumbline.sources.tables import SnapshotTable


def _overwrite_findings(
    findings: DataFrame, store: Store, min_severity: str
) -> DataFrame:
    filtered_df = findings_by_severity(findings, min_severity)
    return store.publish("findings", sort_rows(filtered_df, severity_sort_order()))


def load_findings(csv_path: str, store: Store, min_severity: str = LOW) -> DataFrame:
    """Rebuild the findings table from a CSV, ordered by descending severity.

    Rows with an invalid timestamp are written unchanged to ``rejected_findings``. The store's own
    CSV is treated as empty until a report writes it; any other path must exist.
    """
    if csv_path == store.findings_csv and not Folder(store.spark, csv_path).exists():
        raw_df = create_empty_df(store.spark, FINDINGS_AS_TEXT)
    else:
        raw_df = read_findings(store.spark, csv_path)
    store.publish("rejected_findings", raw_df.filter(has_invalid_timestamp()))
    valid_df = parse_findings(raw_df.filter(~has_invalid_timestamp()))
    return _overwrite_findings(valid_df, store, min_severity)


def refresh_findings(
    history: DataFrame,
    store: Store,
    min_severity: str = LOW,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rebuild the findings table from the latest profile run, ordered by descending severity."""
    return _overwrite_findings(detect_findings(history, limits), store, min_severity)


def upsert_issues(findings: DataFrame, store: Store) -> DataFrame:
    """Upsert the findings of complete runs into the issues table and return that table.

    New runs are merged incrementally, without rescanning the history. A late-arriving or replayed
    run overwrites its own occurrences and triggers a full rebuild from all occurrences, so the
    upsert is idempotent.
    """
    occurrences_table = RunTable(
        store.spark, store.path("sightings"), ISSUE_OCCURRENCES, run_column="last_seen"
    )
    issues_table = SnapshotTable(store.spark, store.path("problems"), ISSUES)
    written_runs = occurrences_table.replace_runs(get_issue_occurrences(findings))

    existing_df = issues_table.read().select(ISSUE_OCCURRENCES.names)
    high_watermark = existing_df.agg(F.max("last_seen")).first()[0]
    if written_runs and high_watermark and min(written_runs) > high_watermark:
        new_df = occurrences_table.read(
            run for run in occurrences_table.runs() if run > high_watermark
        )
        issues_table.replace(merge_issues(existing_df.unionByName(new_df)))
    else:
        issues_table.replace(merge_issues(occurrences_table.read()))
    return issues_table.read()
