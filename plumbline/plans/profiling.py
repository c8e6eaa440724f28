"""Nightly profiling job."""

import uuid
from collections.abc import Callable
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from plumbline.frames import Tables, create_local_df, get_spark_session
from plumbline.functions.times import naive_utc
from plumbline.operators.profile import profile_tables
from plumbline.schemas import COLUMN_STATISTICS
from plumbline.scratch import short_lived_stages, stage_result, union_in_batches
from plumbline.sources.history import ProfileHistory
from plumbline.sources.store import Store
from plumbline.sources.tables import SnapshotTable
from plumbline.sources.warehouse import Patterns, Warehouse
from plumbline.threads import parallel_map

# Tables in one Spark query run in parallel, but a query plan over thousands would be too large.
TABLES_PER_QUERY = 16
QUERIES_AT_ONCE = 4

_AGENDA = (
    StructType()
    .add("table_name", StringType())
    .add("profiled_at", TimestampNTZType())
    .add("result_folder", StringType())
)


def apply_in_table_batches(
    tables: Tables, operator: Callable[[Tables], DataFrame]
) -> DataFrame:
    """Apply an operator that returns a few rows per column to batches of tables and union the results."""
    if len(tables) <= TABLES_PER_QUERY:
        return operator(tables)

    def process_batch(batch: tuple) -> DataFrame:
        return stage_result(lambda: operator(dict(batch))).rows

    batches = batched(tables.items(), TABLES_PER_QUERY)
    return union_in_batches(
        parallel_map(get_spark_session(tables), process_batch, batches, QUERIES_AT_ONCE)
    )


def profile_and_store(
    history: ProfileHistory,
    tables: Tables,
    profiled_at: datetime,
    profiler: Callable[[Tables], DataFrame],
) -> DataFrame:
    """Profile the tables, save the run, clean up staging data and return their stored profile rows."""
    with short_lived_stages():
        history.store_run(apply_in_table_batches(tables, profiler), profiled_at)
    return history.read([profiled_at]).filter(F.col("table_name").isin(list(tables)))


def run_profile(
    warehouse: Warehouse, store: Store, profiled_at: datetime, exclude: Patterns = ()
) -> DataFrame:
    """Profile every monitored table, merge the run into the history and return its stored rows.

    The write is atomic, and a rerun with the same timestamp replaces its rows. An unreadable
    table fails the run before anything is stored.
    """
    return profile_and_store(
        store.history, warehouse.tables(exclude), profiled_at, profile_tables
    )


def _active_run_table(store: Store) -> SnapshotTable:
    """Return the state table listing the active run's tables. It is empty if no run is active."""
    return SnapshotTable(store.spark, store.path("profile_agenda"), _AGENDA)


def begin_profile(
    warehouse: Warehouse, store: Store, profiled_at: datetime, exclude: Patterns = ()
) -> None:
    """Start a resumable profile run, unless one is already active.

    This only records the run's timestamp and table list. ``continue_profile`` does the profiling.
    """
    run_table = _active_run_table(store)
    if run_table.exists() and not run_table.read().isEmpty():
        return
    run_folder = f"profile_progress/{uuid.uuid4().hex}"
    entries = [
        (relation.name, naive_utc(profiled_at), f"{run_folder}/{index}")
        for index, relation in enumerate(warehouse.monitored(exclude))
    ]
    run_table.replace(create_local_df(store.spark, entries, _AGENDA))


def continue_profile(
    warehouse: Warehouse,
    store: Store,
    max_tables: int | None = None,
    max_workers: int = 4,
) -> bool:
    """Resume the active run using only persisted state and return whether it is complete.

    Each table's profile is saved on completion, so an interruption only loses the tables in
    progress. The run is committed to the history after its last table and is not visible to checks
    until then. Use ``max_tables`` to spread a large schema over several maintenance windows.
    """
    run_table = _active_run_table(store)
    entries = sorted(run_table.read().collect())
    results = {
        name: SnapshotTable(store.spark, store.path(folder), COLUMN_STATISTICS)
        for name, _, folder in entries
    }
    pending_tables = [name for name, result in results.items() if not result.exists()]
    batch = pending_tables[:max_tables]

    def save_table_profile(name: str) -> None:
        results[name].replace(profile_tables({name: warehouse.read(name)}))

    parallel_map(store.spark, save_table_profile, batch, max_workers)
    if batch != pending_tables:
        return False
    if entries:
        profile_df = union_in_batches(result.read() for result in results.values())
        store.history.store_run(profile_df, entries[0].profiled_at)
        run_table.replace(create_local_df(store.spark, [], _AGENDA))
    return True
