"""Drift checks of the latest profile against its baseline, using only the profile history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.frames import explode_non_null_structs
from plumbline.functions.conditions import (
    DEFAULT_THRESHOLDS,
    EMPTY_PCT,
    NULL_MULTIPLIER,
    ROW_CHANGE_PCT,
    STALE_HOURS,
    Thresholds,
    null_growth_ratio,
    is_null_spike,
    is_rate_above,
    row_count_change_pct,
    is_row_count_anomaly,
)
from plumbline.functions.exact import Number, exact_pct, exceeds_percent, percent
from plumbline.functions.times import hours_between, timestamp_literal
from plumbline.functions.values import null_to_false, make_typed_struct, format_message
from plumbline.operators.runs import (
    BASELINE_PREFIX,
    Run,
    latest_profile,
    get_latest_runs,
    table_row_counts,
    with_baseline,
)
from plumbline.operators.tallies import empty_string_pct, non_null_count
from plumbline.schemas import COLUMN_KEY, FAILURE

COLUMN_ADDED = "column_added"
COLUMN_REMOVED = "column_removed"
TYPE_CHANGED = "type_changed"


def current_and_baseline(statistic: str) -> tuple[Column, Column]:
    """Return the current and baseline columns for a statistic."""
    return F.col(statistic), F.col(BASELINE_PREFIX + statistic)


def schema_change() -> Column:
    """Classify a column's schema change in a full outer join of two runs; null if unchanged."""
    current, baseline = current_and_baseline("data_type")
    return (
        F.when(baseline.isNull(), COLUMN_ADDED)
        .when(current.isNull(), COLUMN_REMOVED)
        .when(current != baseline, TYPE_CHANGED)
    )


def is_all_null() -> Column:
    return (F.col("row_count") > 0) & (F.col("null_count") == F.col("row_count"))


def join_row_counts(current: Run, baseline: Run) -> DataFrame:
    counts = [table_row_counts(run.rows) for run in (current, baseline)]
    return with_baseline(*counts, keys=["table_name"])


def _join_common_columns(history: DataFrame) -> DataFrame:
    current, baseline = get_latest_runs(history, 2)
    return with_baseline(current.rows, baseline.rows)


def null_drift(history: DataFrame, multiplier: Number = NULL_MULTIPLIER) -> DataFrame:
    """Return columns whose null rate exceeds both 1% and a multiple of a positive baseline."""
    return (
        _join_common_columns(history)
        .filter(is_null_spike(*current_and_baseline("null_pct"), multiplier))
        .select(
            *COLUMN_KEY,
            F.col("null_pct").alias("current_null_pct"),
            "baseline_null_pct",
            null_growth_ratio(*current_and_baseline("null_pct"))
            .cast("double")
            .alias("multiplier"),
        )
    )


def row_count_anomaly(
    history: DataFrame, threshold_pct: Number = ROW_CHANGE_PCT
) -> DataFrame:
    """Return tables whose row count increased or decreased by more than the threshold."""
    return (
        join_row_counts(*get_latest_runs(history, 2))
        .filter(is_row_count_anomaly(*current_and_baseline("row_count"), threshold_pct))
        .select(
            "table_name",
            F.col("row_count").alias("current_count"),
            F.col("baseline_row_count").alias("baseline_count"),
            row_count_change_pct(*current_and_baseline("row_count"))
            .cast("double")
            .alias("change_pct"),
        )
    )


def check_profile_freshness(
    history: DataFrame, as_of: datetime, max_hours: int = STALE_HOURS
) -> DataFrame:
    """Return one row if the last profiling run was more than ``max_hours`` before ``as_of``."""
    return (
        history.agg(F.max("profiled_at").alias("last_profiled"))
        .withColumn("as_of", timestamp_literal(as_of))
        .withColumn(
            "hours_since_profile", hours_between(F.col("last_profiled"), F.col("as_of"))
        )
        .filter(F.col("hours_since_profile") > max_hours)
    )


def exceeds_empty_rate(max_pct: Number) -> Column:
    """Check whether a profile row's empty-string rate, rounded to 2 decimals, exceeds the limit."""
    empty_count = F.col("empty_string_count")
    return (
        (empty_count > 0)
        & (non_null_count() > 0)
        & is_rate_above(empty_count, non_null_count(), max_pct)
    )


def check_empty_string_rate(
    history: DataFrame, max_pct: Number = EMPTY_PCT
) -> DataFrame:
    """Return columns in the latest run that exceed the empty-string limit. Needs no baseline."""
    non_null_col = non_null_count().alias("non_null_count")
    failing_df = latest_profile(history).filter(exceeds_empty_rate(max_pct))
    return failing_df.select(
        *COLUMN_KEY, "empty_string_count", non_null_col, empty_string_pct()
    )


def schema_drift(
    history: DataFrame,
    kinds: Sequence[str] = (COLUMN_ADDED, COLUMN_REMOVED, TYPE_CHANGED),
) -> DataFrame:
    """Return columns that were added, removed or changed type. The first run reports no drift."""
    current, baseline = get_latest_runs(history, 2)
    return (
        with_baseline(current.rows, baseline.rows, "full" if baseline.at else "inner")
        .select(
            *COLUMN_KEY,
            schema_change().alias("drift_type"),
            F.col("baseline_data_type").alias("baseline_type"),
            F.col("data_type").alias("current_type"),
        )
        .filter(F.col("drift_type").isin(*kinds))
    )


def range_drift(history: DataFrame) -> DataFrame:
    """Return columns whose minimum decreased or whose maximum increased."""
    (current_min, baseline_min), (current_max, baseline_max) = current_and_baseline(
        "min_value"
    ), current_and_baseline("max_value")
    return (
        _join_common_columns(history)
        .select(
            *COLUMN_KEY,
            baseline_min.alias("baseline_min"),
            current_min.alias("current_min"),
            baseline_max.alias("baseline_max"),
            current_max.alias("current_max"),
            null_to_false(current_min < baseline_min).alias("min_fell"),
            null_to_false(current_max > baseline_max).alias("max_rose"),
        )
        .filter(F.col("min_fell") | F.col("max_rose"))
    )


def uniqueness_lost(history: DataFrame) -> DataFrame:
    """Return columns that were unique in the baseline and now contain duplicates."""
    current_distinct, baseline_distinct = current_and_baseline("distinct_count")
    was_unique = (baseline_distinct > 0) & (
        baseline_distinct == non_null_count(BASELINE_PREFIX)
    )
    return (
        _join_common_columns(history)
        .filter(was_unique & (current_distinct < non_null_count()))
        .select(
            *COLUMN_KEY,
            non_null_count().alias("non_null_count"),
            current_distinct,
            (non_null_count() - current_distinct).alias("surplus_rows"),
        )
    )


def find_all_null_columns(history: DataFrame) -> DataFrame:
    """Return all-null columns in the latest run, with the last run in which each had a value."""
    last_populated_df = (
        history.filter(F.col("null_count") < F.col("row_count"))
        .groupBy(*COLUMN_KEY)
        .agg(F.max("profiled_at").alias("last_filled_at"))
    )
    all_null_df = (
        latest_profile(history).filter(is_all_null()).select(*COLUMN_KEY, "row_count")
    )
    return all_null_df.join(last_populated_df, COLUMN_KEY, "left")


def check_all(history: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Return all check failures between the two latest runs."""
    return check_run(*get_latest_runs(history, 2), limits)


def check_run(
    current: Run, baseline: Run, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all check failures between the two given runs."""
    return list_failures(with_baseline(current.rows, baseline.rows, "full"), limits)


def failure_conditions(limits: Thresholds) -> dict[str, Column]:
    """Map each check type to its failure condition on a profile row joined to its baseline."""
    empty_count = F.col("empty_string_count")
    return {
        "null_drift": is_null_spike(
            *current_and_baseline("null_pct"), limits.null_multiplier
        ),
        "row_count_anomaly": is_row_count_anomaly(
            *current_and_baseline("row_count"), limits.row_change_pct
        ),
        "empty_strings": exceeds_percent(
            empty_count, non_null_count(), limits.empty_pct
        ),
        "schema_drift": schema_change() != COLUMN_ADDED,
    }


def list_failures(
    joined_df: DataFrame, limits: Thresholds, keep: Sequence[str] = ()
) -> DataFrame:
    """Return null drift, row count, empty-string and schema drift failures in one pass.

    ``joined_df`` is a full outer join of profile rows with their baselines. Added columns are not
    failures. Row count anomalies are table-level, so identical ones are deduplicated across
    columns. The empty-string rate is compared before it is rounded.
    """
    conditions = failure_conditions(limits)

    def build_failure(check_type: str, message: Column, **overrides: Column) -> Column:
        fields = {"column_name": F.col("column_name"), "message": message} | overrides
        return F.when(
            conditions[check_type],
            make_typed_struct(FAILURE, check_type=check_type, **fields),
        )

    null_pct, baseline_null_pct = current_and_baseline("null_pct")
    data_type, baseline_type = current_and_baseline("data_type")
    change_pct = row_count_change_pct(*current_and_baseline("row_count"))
    empty_rate = percent(F.col("empty_string_count"), non_null_count(), places=1)
    candidates = [
        build_failure(
            "null_drift",
            format_message(
                "Nulls went from %s%% to %s%%",
                exact_pct(baseline_null_pct),
                exact_pct(null_pct),
            ),
            metric=null_growth_ratio(null_pct, baseline_null_pct),
        ),
        build_failure(
            "row_count_anomaly",
            format_message("The table's size moved by %s%%", change_pct),
            metric=change_pct,
            column_name=F.lit(None),
        ),
        build_failure(
            "empty_strings",
            format_message("%s%% of the values are empty strings", empty_rate),
            metric=empty_rate,
        ),
        build_failure(
            "schema_drift",
            format_message(
                "This %s column is now %s",
                baseline_type,
                F.ifnull(data_type, F.lit("gone")),
            ),
            baseline_type=baseline_type,
            current_type=data_type,
        ),
    ]
    return explode_non_null_structs(
        joined_df, [*keep, "table_name"], candidates
    ).distinct()
