"""Run the monitor's jobs from a scheduler. The exit status is 1 if a check fails."""

import argparse
import json
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from plumbline.folders import Folder
from plumbline.frames import create_empty_df
from plumbline.functions.conditions import (
    EMPTY_PCT,
    NULL_MULTIPLIER,
    ROW_CHANGE_PCT,
    STALE_HOURS,
    Thresholds,
)
from plumbline.operators.drift import check_profile_freshness
from plumbline.operators.findings import LOW
from plumbline.operators.suite import PASS
from plumbline.plans.build import build_and_test
from plumbline.plans.findings import load_findings
from plumbline.plans.monitoring import check_history, check_stored_run
from plumbline.plans.outcome import Outcome
from plumbline.plans.profiling import begin_profile, continue_profile, run_profile
from plumbline.plans.reporting import (
    NoProfileSaved,
    generate_from_saved_profiles,
    profile_and_generate,
    profile_and_report,
)
from plumbline.plans.validation import run_suite, store_failures
from plumbline.schemas import RULES
from plumbline.session import session_builder
from plumbline.sources.database import DatabaseWarehouse
from plumbline.sources.store import Store
from plumbline.sources.suite_files import read_suite
from plumbline.sources.warehouse import CatalogWarehouse, ParquetWarehouse, Warehouse

Options = argparse.Namespace


def _get_warehouse(store: Store, options: Options) -> Warehouse:
    if options.parquet:
        return ParquetWarehouse(store.spark, options.parquet, options.schema)
    if options.jdbc:
        props = (
            json.loads(options.jdbc_properties.read_text())
            if options.jdbc_properties
            else {}
        )
        return DatabaseWarehouse(store.spark, options.jdbc, options.schema, props)
    return CatalogWarehouse(store.spark, options.schema)


def _get_thresholds(options: Options) -> Thresholds:
    rate_thresholds = options.null_multiplier, options.row_change_pct, options.empty_pct
    return Thresholds(*rate_thresholds, getattr(options, "max_hours", STALE_HOURS))


def _load_suite(store: Store, options: Options) -> DataFrame:
    return read_suite(store.spark, options.suite or store.suite)


def _has_suite(store: Store, options: Options) -> bool:
    return bool(options.suite) or Folder(store.spark, store.suite).exists()


def _print_suite_summary(rules_df: DataFrame, path: str) -> None:
    count = rules_df.count()
    print(
        f"Wrote {count} rules to {path}"
        if count
        else "No rule follows from the profile"
    )


def profile(store: Store, options: Options) -> Outcome | None:
    """profile a schema and add the run to the history"""
    warehouse = _get_warehouse(store, options)
    if not warehouse.monitored(options.exclude):
        # A run with no monitored tables writes no rows for a later check to find, so check it now.
        return check_stored_run(store, options.at)
    if options.resumable:
        begin_profile(warehouse, store, options.at, options.exclude)
        continue_profile(warehouse, store)
    else:
        run_profile(warehouse, store, options.at, options.exclude)
    print(f"The history now has {len(store.history.runs())} run(s)")
    return None


def check(store: Store, options: Options) -> Outcome:
    """list what broke between the two newest runs"""
    return check_history(store.history.newest(2), store, _get_thresholds(options))


def freshness(store: Store, options: Options) -> Outcome:
    """fail if profiling itself has stopped"""
    stale_df = check_profile_freshness(
        store.history.newest(1), options.at, options.max_hours
    )
    return Outcome(stale_df, passed=stale_df.isEmpty())


def report(store: Store, options: Options) -> None:
    """save a rich profile, check it and the foreign keys, and write the findings CSV"""
    run_args = (
        _get_warehouse(store, options),
        store,
        options.at,
        options.exclude,
        options.sample,
    )
    result = profile_and_report(
        *run_args, _get_thresholds(options), options.scan_values
    )
    print(
        f"{result.column_count} columns of {result.table_count} tables; see {store.findings_csv}"
    )


def generate(store: Store, options: Options) -> None:
    """derive a check suite from the saved rich profiles"""
    _print_suite_summary(
        generate_from_saved_profiles(store, options.output),
        options.output or store.suite,
    )


def bootstrap(store: Store, options: Options) -> None:
    """report, then generate"""
    run_args = (
        _get_warehouse(store, options),
        store,
        options.at,
        options.exclude,
        options.sample,
    )
    result = profile_and_generate(
        *run_args, _get_thresholds(options), options.scan_values, options.output
    )
    _print_suite_summary(result.rules, options.output or store.suite)


def validate(store: Store, options: Options) -> Outcome:
    """run a check suite against a schema's tables"""
    tables = _get_warehouse(store, options).tables_and_targets(options.exclude)
    outcome = run_suite(_load_suite(store, options), tables, store)
    if options.store_failures:
        store_failures(_load_suite(store, options), tables, store)
    return Outcome(
        outcome.rows.filter(outcome.rows.status != PASS).drop("rule_id"), outcome.passed
    )


def findings(store: Store, options: Options) -> None:
    """rebuild the findings table from the findings CSV"""
    findings_df = load_findings(
        options.csv or store.findings_csv, store, options.min_severity
    )
    print(f"Stored {findings_df.count()} findings in {store.path('findings')}")


def build(store: Store, options: Options) -> Outcome:
    """findings, profile, check and validate; repeat --at to resume a stopped build"""
    warehouse = _get_warehouse(store, options)
    has_suite = _has_suite(store, options)
    if not has_suite:
        print("There is no suite to run yet; 'bootstrap' derives one")
    return build_and_test(
        store,
        runs={options.at: warehouse},
        findings_csv=options.csv or store.findings_csv,
        suite=(
            _load_suite(store, options)
            if has_suite
            else create_empty_df(store.spark, RULES)
        ),
        tables=warehouse.tables_and_targets(options.exclude),
        exclude=options.exclude,
        min_severity=options.min_severity,
        limits=_get_thresholds(options),
    )


def _build_parser() -> argparse.ArgumentParser:
    source, run, scan, thresholds, max_age, suite, output, csv = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    source.add_argument(
        "--schema", required=True, help="by default one of Spark's own catalog"
    )
    source.add_argument(
        "--exclude", default="", help="table patterns, such as 'staging_*,tmp_?'"
    )
    backend = source.add_mutually_exclusive_group()
    backend.add_argument(
        "--parquet", metavar="FOLDER", help="Parquet tables with a catalog table"
    )
    backend.add_argument("--jdbc", metavar="URL", help="a SQL database")
    source.add_argument(
        "--jdbc-properties", type=Path, metavar="FILE", help="login, as JSON"
    )
    run.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="run time, in UTC",
    )
    scan.add_argument(
        "--sample", type=float, metavar="FRACTION", help="profile from a sample"
    )
    scan.add_argument(
        "--scan-values",
        action="store_true",
        help="also find outliers, bad formats, stale dates",
    )
    max_age.add_argument("--max-hours", type=int, default=STALE_HOURS)
    output.add_argument(
        "--output", metavar="FILE", help="write the suite to this file as well"
    )
    thresholds.add_argument("--null-multiplier", type=float, default=NULL_MULTIPLIER)
    thresholds.add_argument("--row-change-pct", type=float, default=ROW_CHANGE_PCT)
    thresholds.add_argument("--empty-pct", type=float, default=EMPTY_PCT)
    suite.add_argument("--suite", metavar="PATH", help="by default the generated one")
    csv.add_argument(
        "--csv", metavar="PATH", help="by default the one that report wrote"
    )
    csv.add_argument("--min-severity", default=LOW, help="HIGH, MEDIUM or LOW")

    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, parent_parsers in {
        profile: [source, run],
        check: [thresholds],
        freshness: [run, max_age],
        report: [source, run, scan, thresholds, max_age],
        generate: [output],
        bootstrap: [source, run, scan, thresholds, max_age, output],
        validate: [source, suite],
        findings: [csv],
        build: [source, run, thresholds, suite, csv],
    }.items():
        command = commands.add_parser(
            job.__name__, parents=parent_parsers, help=job.__doc__
        )
        command.add_argument(
            "--store", required=True, help="folder of the monitor's own tables"
        )
        command.add_argument(
            "--views-in", metavar="DATABASE", help="expose results as SQL views"
        )
        command.set_defaults(job=job)
    commands.choices["profile"].add_argument(
        "--resumable",
        action="store_true",
        help="store table by table, and resume an open run",
    )
    commands.choices["validate"].add_argument(
        "--store-failures",
        action="store_true",
        help="also store the failing rows and values",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    store = Store(session_builder().getOrCreate(), options.store, options.views_in)
    try:
        outcome = options.job(store, options)
    except NoProfileSaved as error:
        parser.error(f"{error}; run 'report' first")
    if outcome is None:
        return 0
    outcome.rows.show(100, truncate=False)
    print("PASSED" if outcome.passed else "FAILED")
    return 0 if outcome.passed else 1
