"""Select, join and upsert runs in a profile history.

A run is identified by ``profiled_at``. Unless documented otherwise, runs are ranked across all
tables: the latest is the current profile and the previous one is the baseline.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.times import timestamp_literal
from plumbline.operators.ranking import number_rows
from plumbline.schemas import COLUMN_KEY, HISTORY_KEY, PROFILE
from plumbline.scratch import Staged

BASELINE_PREFIX = "baseline_"


@dataclass(frozen=True)
class Run:
    """A profiling run's timestamp and rows. A missing run has ``at=None`` and no rows."""

    at: datetime | None
    rows: DataFrame


def get_latest_runs(history: DataFrame, count: int) -> list[Run]:
    """Return exactly ``count`` runs, latest first, padding with empty runs if necessary.

    Each run is filtered by a timestamp literal to allow predicate pushdown.
    """
    latest_df = (
        history.select("profiled_at")
        .distinct()
        .orderBy(F.desc("profiled_at"))
        .limit(count)
    )
    timestamps = [row.profiled_at for row in latest_df.collect()]
    timestamps += [None] * (count - len(timestamps))
    return [
        Run(ts, history.filter(F.col("profiled_at") == timestamp_literal(ts)))
        for ts in timestamps
    ]


def latest_profile(history: DataFrame) -> DataFrame:
    return get_latest_runs(history, 1)[0].rows


def baseline_profile(history: DataFrame) -> DataFrame:
    """Return the second most recent run, or an empty DataFrame if there are fewer than two."""
    return get_latest_runs(history, 2)[1].rows


def baseline_per_table(history: DataFrame) -> DataFrame:
    """Return each table's second most recent run, with its latest run time as ``current_at``."""
    recency_window = Window.partitionBy("table_name").orderBy(F.desc("profiled_at"))
    previous_runs_df = (
        history.select("table_name", "profiled_at")
        .distinct()
        .withColumn("age", F.row_number().over(recency_window))
        .withColumn("current_at", F.lag("profiled_at").over(recency_window))
        .filter(F.col("age") == 2)
    )
    baselines_df = history.join(previous_runs_df, ["table_name", "profiled_at"])
    return baselines_df.select(*history.columns, "current_at")


def build_run_index(history: DataFrame) -> Staged:
    """Rank run timestamps by ``age``: 1 for the latest run, 2 for the previous one, and so on."""
    return number_rows(
        history.select("profiled_at").distinct(), [F.desc("profiled_at")], "age"
    )


def table_row_counts(history: DataFrame) -> DataFrame:
    """Return the row and column counts of each table in each run.

    If a table's columns report different row counts, the first column by name is used.
    """
    return history.groupBy("table_name", "profiled_at").agg(
        F.min_by("row_count", "column_name").alias("row_count"),
        F.count("*").alias("column_count"),
    )


def with_baseline(
    current: DataFrame,
    baseline: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = COLUMN_KEY,
) -> DataFrame:
    """Join two profiles, prefixing the baseline's non-key columns with ``baseline_``."""
    rename_map = {
        name: BASELINE_PREFIX + name for name in baseline.columns if name not in keys
    }
    return current.join(baseline.withColumnsRenamed(rename_map), list(keys), how)


def append_profile(history: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Return the history with the profile's rows upserted by table, column and run."""
    unmatched_df = history.join(profile_df, HISTORY_KEY, "left_anti").select(
        history.columns
    )
    return unmatched_df.unionByName(profile_df)


def has_history_key() -> Column:
    """Build a predicate that checks a profile row's table, column and run keys are non-null."""
    has_table, has_column, has_run = map(F.isnotnull, HISTORY_KEY)
    return has_table & has_column & has_run


def deduplicate_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Keep the last received profile row per key, breaking ties by highest ``delivery_id``.

    Rows with a null key column are dropped. Also supports streaming DataFrames.
    """
    payload = F.struct(*(name for name in PROFILE.names if name not in HISTORY_KEY))
    return (
        arrivals_df.filter(has_history_key())
        .groupBy(*HISTORY_KEY)
        .agg(F.max_by(payload, F.struct("received_at", "delivery_id")).alias("figures"))
        .select(*COLUMN_KEY, "figures.*", "profiled_at")
    )
