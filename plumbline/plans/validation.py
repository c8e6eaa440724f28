"""Jobs that validate tables against a check suite."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.frames import Tables
from plumbline.operators.quarantine import with_failure_reasons
from plumbline.operators.suggest import suggest_rules
from plumbline.operators.suite import PASS, evaluate_suite
from plumbline.operators.suite_failures import find_failures
from plumbline.plans.outcome import Outcome
from plumbline.plans.reporting import save_rich_profile
from plumbline.scratch import short_lived_stages
from plumbline.sources.store import Store
from plumbline.sources.suite_files import read_suite, write_suite
from plumbline.sources.tables import SnapshotTable
from plumbline.sources.warehouse import Warehouse

_VERDICT_COLUMN = "row_verdict"


def run_suite(suite_df: DataFrame, tables: Tables, store: Store) -> Outcome:
    """Evaluate the suite and store each rule's result. The job passes only if all rules pass."""
    results_df = store.publish("rule_results", evaluate_suite(suite_df, tables))
    return Outcome(
        results_df, passed=results_df.filter(F.col("status") != PASS).isEmpty()
    )


def store_failures(
    suite_df: DataFrame, tables: Tables, store: Store, row_id: str = "id"
) -> Outcome:
    """Overwrite ``rule_failures`` with the failing rows and values of every rule.

    Rules that could not run are listed in ``rule_errors``. The job passes if both are empty.
    """
    with short_lived_stages():
        failures_df, errors_df = find_failures(suite_df, tables, row_id)
        stored_failures_df = store.publish("rule_failures", failures_df)
    stored_errors_df = store.publish("rule_errors", errors_df)
    return Outcome(
        stored_failures_df,
        passed=stored_failures_df.isEmpty() and stored_errors_df.isEmpty(),
    )


def suggest_and_validate(
    snapshot: Warehouse, snapshot_at: datetime, tables: Tables, store: Store
) -> Outcome:
    """Validate the tables against a suite generated from a trusted snapshot, used as its own baseline."""
    profile_df = save_rich_profile(snapshot, store, snapshot_at)
    write_suite(
        suggest_rules(profile_df, baseline=profile_df, sort_values=True), store.suite
    )
    return run_suite(read_suite(store.spark, store.suite), tables, store)


@dataclass(frozen=True)
class QuarantineResult:
    clean: DataFrame
    quarantined: DataFrame


def quarantine_table(
    name: str, tables: Tables, suite_df: DataFrame, store: Store
) -> QuarantineResult:
    """Split the named table into clean rows and quarantined rows with their failure reasons.

    A single write produces the partitions ``row_verdict=clean`` and ``row_verdict=quarantined``, so
    each row is evaluated once and lands in exactly one partition, and a rerun replaces both together.
    The partitions are exposed as the views ``dq_clean_<name>`` and ``dq_quarantined_<name>``.
    """
    row_status = F.when(F.size("reasons") == 0, "clean").otherwise("quarantined")
    with short_lived_stages():
        evaluated_df = with_failure_reasons(name, tables, suite_df).withColumn(
            _VERDICT_COLUMN, row_status
        )
        output_table = SnapshotTable(
            store.spark, store.path(f"checked_{name}"), evaluated_df.schema
        )
        output_table.replace(evaluated_df, partition_by=[_VERDICT_COLUMN])
    for partition, excluded_columns in {
        "clean": f"{_VERDICT_COLUMN}, reasons",
        "quarantined": _VERDICT_COLUMN,
    }.items():
        query = f"SELECT * EXCEPT ({excluded_columns}) FROM ({output_table.as_sql()}) WHERE {_VERDICT_COLUMN} = '{partition}'"
        store.expose(f"{partition}_{name}", query)
    stored_df = output_table.read()
    return QuarantineResult(
        clean=stored_df.filter(F.col(_VERDICT_COLUMN) == "clean").drop(
            _VERDICT_COLUMN, "reasons"
        ),
        quarantined=stored_df.filter(F.col(_VERDICT_COLUMN) == "quarantined").drop(
            _VERDICT_COLUMN
        ),
    )
