"""Jobs that process an incrementally loaded table by load day."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.frames import create_local_df
from plumbline.functions.conditions import DEFAULT_THRESHOLDS, Thresholds
from plumbline.functions.times import timestamp_literal
from plumbline.functions.values import column
from plumbline.operators.profile import profile_segments
from plumbline.operators.sketches import daily_sketches
from plumbline.operators.snapshots import evaluate_daily_loads
from plumbline.operators.tallies import count_profile
from plumbline.schemas import LOAD_AUDIT_RESULTS
from plumbline.sources.store import Store
from plumbline.sources.tables import KeyedTable, PartitionedTable, SnapshotTable

_DAY = timedelta(days=1)
_DAY_AND_COLUMN = ["load_day", "column_name"]
_LABEL = "_load_day"


def profile_new_days(table: DataFrame, loaded_at: str, path: str) -> DataFrame:
    """Profile the load days not yet stored at ``path`` and return all stored profiles.

    Stored days are never reprocessed, so pass only days that have finished loading.
    """
    load_day = {"load_day": column(loaded_at).cast("date")}
    return _append_new_days(
        table, loaded_at, path, partial(profile_segments, by=load_day)
    )


def sketch_new_days(
    table: DataFrame, loaded_at: str, names: list[str], path: str
) -> DataFrame:
    """Build distinct-count sketches for new load days and return all sketches stored at ``path``.

    The sketches can be merged to estimate distinct counts over any set of days. Stored days are
    never reprocessed, so pass only days that have finished loading.
    """
    summarize = partial(daily_sketches, loaded_at=loaded_at, names=names)
    return _append_new_days(table, loaded_at, path, summarize)


def _append_new_days(
    table: DataFrame,
    loaded_at: str,
    path: str,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    schema = summarize(table).schema
    summary_table = KeyedTable(table.sparkSession, path, schema, _DAY_AND_COLUMN)
    processed_days = {
        row.load_day
        for row in summary_table.read().select("load_day").distinct().collect()
    }
    new_df = table.filter(_exclude_days_filter(table, loaded_at, processed_days))
    if not new_df.isEmpty():
        summary_table.upsert(summarize(new_df))
    return summary_table.read()


def _exclude_days_filter(table: DataFrame, loaded_at: str, days: set[date]) -> Column:
    """Build a filter excluding ``days``, using range predicates so the scan can skip old files."""
    load_time = column(loaded_at)
    if not days:
        return load_time.isNotNull()

    def start_of_day(day: date) -> Column:
        return timestamp_literal(datetime.combine(day, time())).cast(
            table.schema[loaded_at].dataType
        )

    gap_starts = sorted(day + _DAY for day in days if day + _DAY not in days)
    gap_ends = sorted(day for day in days if day - _DAY not in days)
    predicate = (load_time < start_of_day(gap_ends[0])) | (
        load_time >= start_of_day(gap_starts[-1])
    )
    for start, end in zip(gap_starts[:-1], gap_ends[1:], strict=True):
        predicate |= (load_time >= start_of_day(start)) & (
            load_time < start_of_day(end)
        )
    return predicate


@dataclass(frozen=True)
class GatedLoads:
    verdicts: DataFrame
    published: DataFrame
    held: DataFrame


def gate_daily_loads(
    table: DataFrame,
    loaded_at: str,
    store: Store,
    never_empty: Iterable[str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
    reloaded: Iterable[date] = (),
) -> GatedLoads:
    """Write passing load days to ``published_loads`` and quarantine the rest in ``held_loads``.

    Only the ``loaded_at`` column is scanned in full. A day is profiled and written if it is new or
    its row count changed, and is also rewritten if its audit result changed. Corrections that
    preserve the row count are not detected, so list those days in ``reloaded``. Stored days that
    are no longer in the source table are left unchanged. Audit results are written last, so the
    next run retries an interrupted one.
    """
    load_day = column(loaded_at).cast("date")
    row_counts = dict(table.groupBy(load_day).count().collect())
    audit_table = SnapshotTable(
        store.spark, store.path("load_verdicts"), LOAD_AUDIT_RESULTS
    )
    previous = {row.load_day: row for row in audit_table.read().collect()}

    def filter_by_days(days: set[date | None]) -> DataFrame:
        include_undated = load_day.isNull() & F.lit(None in days)
        return table.filter(
            _exclude_days_filter(table, loaded_at, row_counts.keys() - days - {None})
            | include_undated
        )

    changed_days = {
        day
        for day in row_counts
        if day not in previous or previous[day].row_count != row_counts[day]
    }
    changed_days |= row_counts.keys() & set(reloaded)
    profile = count_profile(filter_by_days(changed_days), by={"load_day": load_day})
    profile = profile.drop("min_value", "max_value")
    counts_table = KeyedTable(
        store.spark, store.path("load_counts"), profile.schema, _DAY_AND_COLUMN
    )
    if changed_days:
        counts_table.upsert(profile)

    audit_rows = evaluate_daily_loads(
        counts_table.read(), never_empty, limits
    ).collect()
    passed_by_day = {row.load_day: row.published for row in audit_rows}
    reclassified_days = {
        day for day in previous if previous[day].published != passed_by_day[day]
    }
    if missing_days := reclassified_days - row_counts.keys():
        raise LookupError(
            f"the verdict on {min(missing_days)} has changed, but the table lacks that day"
        )

    output_dfs = []
    for name, passed in (("published_loads", True), ("held_loads", False)):
        target_table = PartitionedTable(store.spark, store.path(name), table.schema)
        days_to_write = {
            day
            for day in changed_days | reclassified_days
            if passed_by_day[day] == passed
        }
        days_to_clear = [
            str(day) for day in reclassified_days if passed_by_day[day] != passed
        ]
        if days_to_write or days_to_clear:
            partition_value = F.ifnull(load_day.cast("string"), F.lit("undated"))
            updates_df = (
                filter_by_days(days_to_write)
                .withColumn(_LABEL, partition_value)
                .hint("rebalance", _LABEL)
            )
            target_table.replace_partitions(
                updates_df, F.col(_LABEL), emptied=days_to_clear
            )
        store.expose(name, target_table.as_sql())
        output_dfs.append(target_table.read())
    audit_df = store.publish(
        "load_verdicts", create_local_df(store.spark, audit_rows, LOAD_AUDIT_RESULTS)
    )
    return GatedLoads(audit_df, *output_dfs)
