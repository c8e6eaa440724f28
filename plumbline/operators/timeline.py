"""Reports over the full profile history.

Windows are partitioned by table or by column, so each partition holds at most one row per run.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.frames import explode_non_null_structs, create_local_df
from plumbline.functions.conditions import (
    DEFAULT_THRESHOLDS,
    EMPTY_PCT,
    STALE_HOURS,
    Thresholds,
    is_null_spike,
    is_row_count_anomaly,
)
from plumbline.functions.exact import Number, exceeds_percent
from plumbline.functions.times import hours_between, timestamp_literal
from plumbline.functions.values import null_to_false, make_struct
from plumbline.operators.drift import (
    COLUMN_REMOVED,
    TYPE_CHANGED,
    current_and_baseline,
    failure_conditions,
    is_all_null,
    list_failures,
)
from plumbline.operators.joins import lookup
from plumbline.operators.runs import (
    BASELINE_PREFIX,
    get_latest_runs,
    build_run_index,
    table_row_counts,
    with_baseline,
)
from plumbline.operators.tallies import non_null_count
from plumbline.schemas import COLUMN_KEY, HISTORY_KEY
from plumbline.scratch import Staged, get_shuffle_partitions, stage


def _join_previous_run(
    rows: DataFrame,
    run_index: Staged,
    keys: Sequence[str],
    how: str,
    checks: Iterable[Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Join every run's rows to those of the previous run in a single join.

    The join shuffles each row twice, so pairs known to pass all ``checks`` are filtered out first.
    Spark chooses the join's partition count unless ``num_partitions`` is given.
    """
    indexed_df = lookup(rows, run_index, "profiled_at").drop("profiled_at")
    current_df, baseline_df = _find_candidate_failures(
        indexed_df, keys, reduce(or_, checks)
    )
    if num_partitions:
        current_df = current_df.repartition(num_partitions, *keys, "age")
    shifted_baseline_df = baseline_df.filter(F.col("age") > 1).withColumn(
        "age", F.col("age") - 1
    )
    return with_baseline(current_df, shifted_baseline_df, how, [*keys, "age"])


def _find_candidate_failures(
    df: DataFrame, keys: Sequence[str], is_failure: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that may fail against the previous run, and the rows needed as baselines.

    A single window pass in run order compares each row with its predecessor. The comparison is
    inconclusive if a key is duplicated in either run, so those rows remain candidates. Rows with a
    null key never match a predecessor.
    """
    run_window = Window.partitionBy(*keys).orderBy(F.desc("age"))
    age = F.col("age")
    has_previous = reduce(and_, map(F.isnotnull, keys)) & (
        F.lag(age).over(run_window) == age + 1
    )
    rows_in_both_runs = F.count("*").over(run_window.rangeBetween(-1, 0))
    is_duplicate = rows_in_both_runs > F.when(has_previous, 2).otherwise(1)
    metrics = [name for name in df.columns if name not in (*keys, "age")]
    baseline_metrics = {
        BASELINE_PREFIX + name: F.when(has_previous, F.lag(name).over(run_window))
        for name in metrics
    }
    next_run_passes = F.lead(F.col("follows") & ~F.col("is_suspect")).over(run_window)
    staged = stage(
        df.withColumns(
            {**baseline_metrics, "follows": has_previous, "is_repeated": is_duplicate}
        )
        .withColumn("is_suspect", null_to_false(is_failure) | F.col("is_repeated"))
        .withColumn("is_baseline", (age > 1) & ~null_to_false(next_run_passes))
        .filter("is_suspect OR is_baseline")
        .select(*df.columns, "is_suspect", "is_baseline")
    )
    # Use a sort-merge join: these rows grow with the history, so they must not be broadcast even if
    # their files are small.
    rows = staged.rows.hint("merge")
    column_names = df.columns
    return rows.filter("is_suspect").select(column_names), rows.filter(
        "is_baseline"
    ).select(column_names)


def _exceeds_empty_string_limit(limit_pct: Number) -> Column:
    return exceeds_percent(F.col("empty_string_count"), non_null_count(), limit_pct)


def drift_backfill(
    history: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the failures that the combined drift check would have reported after each run."""
    run_index = build_run_index(history)
    metrics = ["data_type", "row_count", "null_count", "null_pct", "empty_string_count"]
    rows = history.select(*HISTORY_KEY, *metrics)
    checks = failure_conditions(limits).values()
    # Set the partition count explicitly: nearly every remaining pair fails, and each task holds its
    # failures in memory to deduplicate them.
    num_partitions = get_shuffle_partitions(history.sparkSession)
    joined_df = _join_previous_run(
        rows, run_index, COLUMN_KEY, "full", checks, num_partitions
    )
    return list_failures(
        lookup(joined_df, run_index, "age"), limits, keep=["profiled_at"]
    )


def threshold_sweep(
    history: DataFrame,
    null_multipliers: Sequence[int] = (2, 3, 5, 10),
    row_change_pcts: Sequence[int] = (10, 20, 30, 50),
    empty_pcts: Sequence[int] = (10, 20, 30, 50),
) -> DataFrame:
    """Count the alerts each threshold would have raised across all runs, and the tables affected."""
    # The empty-string check needs no baseline, so shuffle only the highest threshold exceeded
    # instead of the counts.
    exceeded = F.array(
        *(F.when(_exceeds_empty_string_limit(t), t) for t in empty_pcts)
    ).cast("array<int>")
    column_metrics_df = history.select(
        *HISTORY_KEY, "null_pct", F.array_max(exceeded).alias("empty_over")
    )
    column_checks = {
        **{
            ("null_drift", t): is_null_spike(*current_and_baseline("null_pct"), t)
            for t in null_multipliers
        },
        **{("empty_strings", t): F.col("empty_over") >= t for t in empty_pcts},
    }
    table_metrics_df = table_row_counts(history).drop("column_count")
    table_checks = {
        ("row_count_anomaly", t): is_row_count_anomaly(
            *current_and_baseline("row_count"), t
        )
        for t in row_change_pcts
    }
    run_index = build_run_index(history)

    def find_alerts(
        rows: DataFrame, keys: Sequence[str], checks: dict[tuple, Column]
    ) -> DataFrame:
        candidates = [
            F.when(
                is_failure,
                make_struct(check_type=F.lit(check_type), threshold=F.lit(threshold)),
            )
            for (check_type, threshold), is_failure in checks.items()
        ]
        joined_df = _join_previous_run(rows, run_index, keys, "left", checks.values())
        return explode_non_null_structs(joined_df, ["table_name"], candidates)

    alert_counts_df = (
        find_alerts(column_metrics_df, COLUMN_KEY, column_checks)
        .unionByName(find_alerts(table_metrics_df, ["table_name"], table_checks))
        .groupBy("check_type", "threshold")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_distinct("table_name").alias("tables_alerted"),
        )
    )
    thresholds_df = create_local_df(
        history.sparkSession,
        [*column_checks, *table_checks],
        "check_type string, threshold int",
    )
    return thresholds_df.join(alert_counts_df, thresholds_df.columns, "left").fillna(0)


def profile_coverage(history: DataFrame, max_hours: int = STALE_HOURS) -> DataFrame:
    """Report profiling coverage and staleness for each table.

    Counts the runs that included or missed the table since it was first profiled, and measures its
    lag behind the latest run.
    """
    run_index = build_run_index(history)
    (latest_run,) = get_latest_runs(run_index.rows, 1)
    return (
        lookup(
            history.select("table_name", "profiled_at").distinct(),
            run_index,
            "profiled_at",
        )
        .groupBy("table_name")
        .agg(
            F.min("profiled_at").alias("first_profiled"),
            F.max("profiled_at").alias("last_profiled"),
            F.count("*").alias("runs_present"),
            (F.max("age") - F.count("*")).alias("runs_missed"),
        )
        .withColumn(
            "hours_behind",
            hours_between(F.col("last_profiled"), timestamp_literal(latest_run.at)),
        )
        .withColumn("is_stale", F.col("hours_behind") > max_hours)
    )


def failure_streaks(history: DataFrame, empty_pct: Number = EMPTY_PCT) -> DataFrame:
    """Find streaks of consecutive runs where a column was all null or over the empty-string limit."""
    checks = {
        "empty_strings": _exceeds_empty_string_limit(empty_pct),
        "all_null": is_all_null(),
    }
    candidates = [
        F.when(is_failure, make_struct(check_type=F.lit(name)))
        for name, is_failure in checks.items()
    ]
    incident_key = [*COLUMN_KEY, "check_type"]
    # Gaps and islands: run age minus row number is constant within a streak.
    streak_id = F.col("age") - F.row_number().over(
        Window.partitionBy(*incident_key).orderBy("age")
    )
    failures_df = explode_non_null_structs(
        history, [*COLUMN_KEY, "profiled_at"], candidates
    )
    return (
        lookup(failures_df, build_run_index(history), "profiled_at")
        .withColumn("streak", streak_id)
        .groupBy(*incident_key, "streak")
        .agg(
            F.min("profiled_at").alias("first_failed"),
            F.max("profiled_at").alias("last_failed"),
            F.count("*").alias("run_count"),
            (F.min("age") == 1).alias("is_open"),
        )
        .drop("streak")
    )


def schema_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each column's data type, ignoring runs that lack its table."""
    table_window = Window.partitionBy("table_name").orderBy("profiled_at")
    next_runs_df = (
        history.select("table_name", "profiled_at")
        .distinct()
        .withColumn("next_run", F.lead("profiled_at").over(table_window))
    )
    column_window = Window.partitionBy(*COLUMN_KEY).orderBy("profiled_at")
    is_retained = (
        F.lead("profiled_at").over(column_window).eqNullSafe(F.col("next_run"))
    )
    has_type_change = F.lead("data_type").over(column_window) != F.col("data_type")
    prior_version_count = F.count("ended_by").over(
        column_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history.join(next_runs_df, ["table_name", "profiled_at"])
        .withColumn(
            "ended_by",
            F.when(~is_retained, COLUMN_REMOVED).when(has_type_change, TYPE_CHANGED),
        )
        .withColumn("version", (prior_version_count + 1).cast("int"))
        .groupBy(*COLUMN_KEY, "version", "data_type")
        .agg(
            F.min("profiled_at").alias("valid_from"),
            F.max_by("next_run", "profiled_at").alias("valid_to"),
            F.max("ended_by").alias("ended_by"),
        )
    )
