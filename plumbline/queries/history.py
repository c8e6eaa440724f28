"""Checks and reports over the warehouse's profile history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.frames import create_local_df, union_all
from plumbline.functions.times import timestamp_literal
from plumbline.operators import drift, runs, timeline
from plumbline.plans.monitoring import check_history, merge_arrivals, monitor
from plumbline.queries import shop
from plumbline.queries.profiling import profile_table
from plumbline.queries.shop import HISTORY, read
from plumbline.schemas import COLUMN_KEY

_RUN_SUMMARY_SQL = """
    SELECT profiled_at, count(DISTINCT table_name), count(*), count_if(null_count > 0)
    FROM IDENTIFIER(?) GROUP BY profiled_at
"""
_RUN_SUMMARY_SCHEMA = (
    "write_number int, relation string, profiled_at timestamp_ntz, "
    "table_count bigint, column_count bigint, columns_with_nulls bigint"
)


def check_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the warehouse's two latest runs and return all check failures."""
    return check_history(
        read(spark, folder, HISTORY), shop.create_temp_store(spark)
    ).rows


def monitor_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the snapshot, then the live orders and customers, and return both runs' failures."""
    store = shop.create_temp_store(spark)
    output_columns = [*COLUMN_KEY, "check_type", "metric", "message"]
    return union_all(
        monitor(warehouse, store, run_at).rows.select(
            timestamp_literal(run_at).alias("profiled_at"), *output_columns
        )
        for run_at, warehouse in shop.load_warehouses_by_run(spark, folder).items()
    )


def history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming worker profiles into a stored copy of the history and return the result."""
    store = shop.create_temp_store(spark)
    store.history.merge(read(spark, folder, HISTORY))
    return merge_arrivals(read(spark, folder, shop.ARRIVALS), store)


def publish_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the history and baseline views from a separate session after each write.

    Older runs are written first, then the latest, then the second-latest as late-arriving data.
    """
    history_df = read(spark, folder, HISTORY)
    store = shop.create_temp_store(spark)
    latest_run, delayed_run = runs.get_latest_runs(history_df, 2)
    older_runs_df = history_df.filter(
        F.col("profiled_at") < timestamp_literal(delayed_run.at)
    )
    reader_session = spark.newSession()
    summary_rows = []
    with shop.new_database(spark) as database:
        store.keep_views_in(database)
        for write_number, batch_df in enumerate(
            [older_runs_df, latest_run.rows, delayed_run.rows], start=1
        ):
            store.history.merge(batch_df)
            for relation, view in (
                ("history", "dq_profile_history"),
                ("baseline", "dq_baseline"),
            ):
                visible_runs = reader_session.sql(
                    _RUN_SUMMARY_SQL, args=[f"{database}.{view}"]
                ).collect()
                summary_rows += [(write_number, relation, *run) for run in visible_runs]
    return create_local_df(spark, summary_rows, _RUN_SUMMARY_SCHEMA)


def append_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history with a new profile of the payments table appended."""
    return runs.append_profile(
        read(spark, folder, HISTORY), profile_table(spark, folder)
    )


def latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile from the latest run."""
    return runs.latest_profile(read(spark, folder, HISTORY))


def baseline_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile from the second-latest run."""
    return runs.baseline_profile(read(spark, folder, HISTORY))


def baseline_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the second-latest run per table, to support tables that are not profiled nightly."""
    return runs.baseline_per_table(read(spark, folder, HISTORY))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count for each table and run."""
    return runs.table_row_counts(read(spark, folder, HISTORY))


def null_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns whose null rate more than tripled."""
    return drift.null_drift(read(spark, folder, HISTORY))


def row_count_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose row count changed by more than 30 percent."""
    return drift.row_count_anomaly(read(spark, folder, HISTORY))


def profile_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row if the latest profile is more than 48 hours old."""
    return drift.check_profile_freshness(read(spark, folder, HISTORY), shop.AS_OF)


def empty_string_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Columns in which over 30 percent of the values are empty strings."""
    return drift.check_empty_string_rate(read(spark, folder, HISTORY))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find column additions, removals and type changes since the baseline."""
    return drift.schema_drift(read(spark, folder, HISTORY))


def columns_added(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns added since the baseline."""
    return drift.schema_drift(read(spark, folder, HISTORY), [drift.COLUMN_ADDED])


def columns_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns removed since the baseline."""
    return drift.schema_drift(read(spark, folder, HISTORY), [drift.COLUMN_REMOVED])


def column_types_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns whose data type changed since the baseline."""
    return drift.schema_drift(read(spark, folder, HISTORY), [drift.TYPE_CHANGED])


def range_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns whose minimum decreased or whose maximum increased."""
    return drift.range_drift(read(spark, folder, HISTORY))


def uniqueness_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that were unique in the baseline and now contain duplicates."""
    return drift.uniqueness_lost(read(spark, folder, HISTORY))


def all_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find all-null columns and report when each last had a non-null value."""
    return drift.find_all_null_columns(read(spark, folder, HISTORY))


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report missed profiling runs and profile staleness for each table."""
    return timeline.profile_coverage(read(spark, folder, HISTORY))


def drift_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the combined drift checks for every run in the history."""
    failures_df = timeline.drift_backfill(read(spark, folder, HISTORY))
    return failures_df.select("profiled_at", *COLUMN_KEY, "check_type", "metric")


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Group failures in consecutive runs into incidents."""
    return timeline.failure_streaks(read(spark, folder, HISTORY))


def schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each column's data type."""
    return timeline.schema_versions(read(spark, folder, HISTORY))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts each candidate threshold would have raised, to help reduce alert noise."""
    return timeline.threshold_sweep(read(spark, folder, HISTORY))
