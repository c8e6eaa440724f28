"""Jobs that save rich profiles of live tables, report findings and generate a check suite."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.frames import Tables, create_empty_df
from plumbline.functions.conditions import DEFAULT_THRESHOLDS, Thresholds
from plumbline.operators.detection import (
    build_findings_table,
    detect_foreign_key_findings,
    detect_profile_findings,
    value_findings,
)
from plumbline.operators.findings import severity_sort_order
from plumbline.operators.rich_profile import quick_profile, rich_profile
from plumbline.operators.runs import get_latest_runs
from plumbline.operators.suggest import suggest_rules
from plumbline.plans.profiling import apply_in_table_batches, profile_and_store
from plumbline.schemas import RULES
from plumbline.scratch import stage
from plumbline.sources.findings_csv import write_findings
from plumbline.sources.store import Store
from plumbline.sources.suite_files import export_suite, read_suite, write_suite
from plumbline.sources.warehouse import Patterns, Warehouse

log = logging.getLogger(__name__)


class NoProfileSaved(LookupError):
    """Raised when a suite is requested before any profile has been saved."""


@dataclass(frozen=True)
class Report:
    findings: DataFrame
    table_count: int
    column_count: int


@dataclass(frozen=True)
class Audit:
    report: Report
    rules: DataFrame


def save_rich_profile(
    warehouse: Warehouse,
    store: Store,
    profiled_at: datetime,
    exclude: Patterns = (),
    sample: float | None = None,
) -> DataFrame:
    """Save a rich profile of the monitored tables, or a quick sampled profile if ``sample`` is set."""
    relations = warehouse.monitored(exclude)

    def profile_batch(tables: Tables) -> DataFrame:
        if sample is not None:
            return quick_profile(tables, relations, sample)
        return rich_profile(tables, relations).withColumn(
            "sampled_rows", F.expr("bigint(NULL)")
        )

    return profile_and_store(
        store.rich_history, warehouse.tables(exclude), profiled_at, profile_batch
    )


def profile_and_report(
    warehouse: Warehouse,
    store: Store,
    profiled_at: datetime,
    exclude: Patterns = (),
    sample: float | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scan_values: bool = False,
) -> Report:
    """Save a rich profile, compare it to the previous run, check foreign keys and write the findings CSV.

    ``all_null`` findings are excluded because an unpopulated column is not in itself a failure.
    ``scan_values`` rescans the tables for outliers, malformed strings and stale dates.
    """
    save_rich_profile(warehouse, store, profiled_at, exclude, sample)
    current, baseline = store.rich_history.run_and_baseline(profiled_at)
    profile_findings_df = detect_profile_findings(current, baseline, thresholds).filter(
        F.col("category") != "all_null"
    )
    tables = warehouse.tables(exclude)
    fk_findings_df = detect_foreign_key_findings(
        tables, warehouse.monitored(exclude), warehouse.read
    )
    combined_df = profile_findings_df.unionByName(fk_findings_df)
    if scan_values:
        scan_batch = partial(
            value_findings, as_of=profiled_at, max_hours=thresholds.stale_hours
        )
        combined_df = combined_df.unionByName(
            apply_in_table_batches(tables, scan_batch)
        )
    findings_df = stage(build_findings_table(combined_df, profiled_at)).rows
    write_findings(findings_df.orderBy(severity_sort_order()), store.findings_csv)

    report = Report(
        findings_df, len(tables), sum(len(df.columns) for df in tables.values())
    )
    log.info(
        "%d columns of %d tables profiled", report.column_count, report.table_count
    )
    return report


def generate_suite(
    profiles_df: DataFrame, store: Store, sort_values: bool = False
) -> DataFrame:
    """Generate rules from the two latest saved rich profiles and overwrite the stored suite.

    Returns the rules read back from the store. If no rules are generated, nothing is written.
    """
    current, baseline = get_latest_runs(profiles_df, 2)
    if current.at is None:
        raise NoProfileSaved("there is no saved profile to derive a suite from")
    staged_rules = stage(
        suggest_rules(current.rows, baseline.rows, sort_values).drop("rule_id")
    )
    if staged_rules.count == 0:
        return create_empty_df(store.spark, RULES)
    write_suite(staged_rules.rows, store.suite)
    staged_rules.folder.remove()
    return read_suite(store.spark, store.suite)


def generate_from_saved_profiles(
    store: Store, output: str | None = None, until: datetime = datetime.max
) -> DataFrame:
    """Run the suite generation step of ``profile_and_generate`` using only the store."""
    rules_df = generate_suite(
        store.rich_history.newest(2, until), store, sort_values=True
    )
    if output and not rules_df.isEmpty():
        export_suite(rules_df, output)
    return rules_df


def profile_and_generate(
    warehouse: Warehouse,
    store: Store,
    profiled_at: datetime,
    exclude: Patterns = (),
    sample: float | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scan_values: bool = False,
    output: str | None = None,
) -> Audit:
    """Profile, report findings and generate the suite. If profiling fails, the existing suite is kept.

    If ``output`` is set, the suite is also exported to that path as a single file for version control.
    """
    report = profile_and_report(
        warehouse, store, profiled_at, exclude, sample, thresholds, scan_values
    )
    return Audit(report, generate_from_saved_profiles(store, output, until=profiled_at))
