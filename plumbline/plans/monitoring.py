"""Maintain the profile history and check it for drift."""

from datetime import datetime

from pyspark.sql import DataFrame

from plumbline.functions.conditions import DEFAULT_THRESHOLDS, Thresholds
from plumbline.operators.drift import check_run
from plumbline.operators.runs import (
    Run,
    has_history_key,
    deduplicate_arrivals,
    get_latest_runs,
)
from plumbline.plans.outcome import Outcome
from plumbline.plans.profiling import run_profile
from plumbline.scratch import short_lived_stages
from plumbline.sources.store import Store
from plumbline.sources.tables import KeyedTable
from plumbline.sources.warehouse import Patterns, Warehouse


def check_history(
    history: DataFrame, store: Store, limits: Thresholds = DEFAULT_THRESHOLDS
) -> Outcome:
    """Store the drift failures between the two latest runs. The check passes if there are none."""
    return _run_drift_checks(*get_latest_runs(history, 2), store, limits)


def check_stored_run(
    store: Store, profiled_at: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> Outcome:
    """Check the run at ``profiled_at`` against its baseline and store any drift failures.

    If that run found no tables, all baseline tables are treated as removed.
    """
    return _run_drift_checks(
        *store.history.run_and_baseline(profiled_at), store, limits
    )


def _run_drift_checks(
    current: Run, baseline: Run, store: Store, limits: Thresholds
) -> Outcome:
    failures_df = store.publish("drift_failures", check_run(current, baseline, limits))
    return Outcome(failures_df, passed=failures_df.isEmpty())


def monitor(
    warehouse: Warehouse,
    store: Store,
    profiled_at: datetime,
    exclude: Patterns = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Outcome:
    """Profile the warehouse, store the run and check it against the previous run, if any."""
    run_profile(warehouse, store, profiled_at, exclude)
    return check_stored_run(store, profiled_at, limits)


def merge_arrivals(arrivals: DataFrame, store: Store) -> DataFrame:
    """Upsert profile rows delivered by workers and return the full stored history.

    Rows with an incomplete history key are written to ``rejected_arrivals``. Both writes are
    atomic upserts, so an interrupted merge is safe to rerun.
    """
    path = store.path("rejected_arrivals")
    rejected_table = KeyedTable(store.spark, path, arrivals.schema, key=["delivery_id"])
    rejected_table.upsert(arrivals.filter(~has_history_key()).distinct())
    with short_lived_stages():
        store.history.merge(deduplicate_arrivals(arrivals))
    return store.history.read()
