"""Diagnose data changes by comparing two snapshots or two loads of a table."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plumbline.frames import get_column_names_by_type, select_columns
from plumbline.functions.conditions import (
    DEFAULT_THRESHOLDS,
    NULL_MULTIPLIER,
    Thresholds,
    is_null_spike,
    is_row_count_anomaly,
)
from plumbline.functions.exact import Number, exceeds_percent, percent_column
from plumbline.functions.values import is_text, null_to_false, format_message
from plumbline.operators.checks import build_join_keys
from plumbline.operators.frequencies import with_column_metadata, value_frequencies
from plumbline.operators.sketches import estimate_distinct
from plumbline.operators.suggest import MAX_CATEGORY_VALUES
from plumbline.operators.tallies import count_profile, non_null_count

_BASELINE, _CURRENT = "baseline", "current"


def shared_columns(
    baseline: DataFrame,
    current: DataFrame,
    type_filter: Callable[[DataType], bool] = lambda _: True,
) -> list[str]:
    """Return the names of columns that exist and satisfy ``type_filter`` in both snapshots."""
    baseline_columns = set(get_column_names_by_type(baseline, type_filter))
    return [
        name
        for name in get_column_names_by_type(current, type_filter)
        if name in baseline_columns
    ]


def _union_snapshots(baseline: DataFrame, current: DataFrame) -> DataFrame:
    tagged_baseline_df = baseline.withColumn("side", F.lit(_BASELINE))
    return tagged_baseline_df.unionByName(current.withColumn("side", F.lit(_CURRENT)))


def _sum_for_side(side: str, count: Column) -> Column:
    return F.sum(F.when(F.col("side") == side, count).otherwise(0))


def null_drift_by_segment(
    baseline: DataFrame,
    current: DataFrame,
    segment: str,
    multiplier: Number = NULL_MULTIPLIER,
) -> DataFrame:
    """Compare each column's null rate between snapshots per ``segment`` value, including null."""
    names = [name for name in shared_columns(baseline, current) if name != segment]
    baseline_segment, current_segment = build_join_keys(
        baseline, segment, current, segment
    )
    row_counts = {
        side: _sum_for_side(side, F.col("row_count")) for side in (_BASELINE, _CURRENT)
    }
    null_counts = {
        side: _sum_for_side(side, F.col("null_count")) for side in (_BASELINE, _CURRENT)
    }
    drifted = is_null_spike(
        F.col("current_null_pct"), F.col("baseline_null_pct"), multiplier
    )
    return (
        _union_snapshots(
            count_profile(baseline, names, {"segment": baseline_segment}),
            count_profile(current, names, {"segment": current_segment}),
        )
        .groupBy(F.col("segment").alias(segment), "column_name")
        .agg(
            *(row_counts[side].alias(f"{side}_rows") for side in row_counts),
            *(
                percent_column(f"{side}_null_pct", null_counts[side], row_counts[side])
                for side in row_counts
            ),
            (null_counts[_CURRENT] - null_counts[_BASELINE]).alias("added_nulls"),
        )
        .withColumn("drifted", null_to_false(drifted))
    )


def value_drift(
    baseline: DataFrame, current: DataFrame, max_values: int = MAX_CATEGORY_VALUES
) -> DataFrame:
    """Compare value counts and percentages for string columns that are categorical in the baseline.

    An HLL sketch first excludes columns whose cardinality is far above ``max_values``, so free
    text is never shuffled. The remaining columns are filtered by their exact distinct count.
    """
    strings_df = select_columns(baseline, shared_columns(baseline, current, is_text))
    candidates_df = estimate_distinct(strings_df).filter(
        F.col("distinct_estimate") <= 10 * max_values
    )
    names = [row.column_name for row in candidates_df.collect()]
    snapshots = {
        _BASELINE: select_columns(baseline, names),
        _CURRENT: select_columns(current, names),
    }
    counts_df = (
        with_column_metadata(value_frequencies(snapshots), snapshots)
        .filter(~F.col("is_null"))
        .withColumnRenamed("table_name", "side")
        .groupBy("column_name", "value")
        .agg(
            *(
                _sum_for_side(side, F.col("n_records")).alias(f"{side}_count")
                for side in snapshots
            )
        )
    )
    baseline_count = F.col("baseline_count")
    current_count = F.col("current_count")
    categorical_totals_df = (
        counts_df.groupBy("column_name")
        .agg(
            F.sum(baseline_count).alias("baseline_total"),
            F.sum(current_count).alias("current_total"),
            F.count_if(baseline_count > 0).alias("baseline_values"),
        )
        .filter(F.col("baseline_values").between(1, max_values))
    )
    change_type = (
        F.when(baseline_count == 0, "new")
        .when(current_count == 0, "vanished")
        .otherwise("kept")
    )
    # Safe to broadcast: one row per column.
    return counts_df.join(F.broadcast(categorical_totals_df), "column_name").select(
        *counts_df.columns,
        percent_column("baseline_pct", baseline_count, F.col("baseline_total")),
        percent_column("current_pct", current_count, F.col("current_total")),
        change_type.alias("change_type"),
    )


def row_change_breakdown(
    baseline: DataFrame, current: DataFrame, key: str
) -> DataFrame:
    """Break down a row count change into added keys, removed keys, duplicates and null keys.

    ``ids_added - ids_removed + surplus_change + null_id_change`` always equals the net change.
    """
    baseline_key, current_key = build_join_keys(baseline, key, current, key)
    key_counts_df = (
        _union_snapshots(
            baseline.select(baseline_key.alias("id")),
            current.select(current_key.alias("id")),
        )
        .groupBy("id")
        .agg(
            _sum_for_side(_BASELINE, F.lit(1)).alias("before"),
            _sum_for_side(_CURRENT, F.lit(1)).alias("now"),
        )
    )
    baseline_count = F.col("before")
    current_count = F.col("now")
    has_key = F.isnotnull("id")

    def sum_or_zero(count: Column) -> Column:
        return F.ifnull(F.sum(count), F.lit(0))

    def count_duplicates(count: Column) -> Column:
        return F.greatest(count - 1, F.lit(0))

    return key_counts_df.agg(
        sum_or_zero(baseline_count).alias("baseline_rows"),
        sum_or_zero(current_count).alias("current_rows"),
        F.count_if(has_key & (baseline_count == 0)).alias("ids_added"),
        F.count_if(has_key & (current_count == 0)).alias("ids_removed"),
        F.count_if(has_key & (baseline_count > 0) & (current_count > 0)).alias(
            "ids_kept"
        ),
        sum_or_zero(
            F.when(
                has_key,
                count_duplicates(current_count) - count_duplicates(baseline_count),
            )
        ).alias("surplus_change"),
        sum_or_zero(F.when(~has_key, current_count - baseline_count)).alias(
            "null_id_change"
        ),
    )


def evaluate_daily_loads(
    counts_df: DataFrame,
    non_empty_columns: Iterable[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Validate each load day against the previous day with rows and list its failure ``reasons``.

    ``counts_df`` is a ``count_profile`` grouped by ``load_day``. Row counts and null rates are
    checked for all columns, and empty strings only for ``non_empty_columns``. Rows with a null
    ``load_day`` are never published.
    """

    def get_previous_value(statistic: str) -> Column:
        column_window = Window.partitionBy("column_name", F.isnull("load_day"))
        return F.lag(statistic).over(column_window.orderBy("load_day"))

    name = F.col("column_name")
    has_volume_anomaly = is_row_count_anomaly(
        F.col("row_count"), get_previous_value("row_count"), thresholds.row_change_pct
    )
    has_null_spike = is_null_spike(
        F.col("null_pct"), get_previous_value("null_pct"), thresholds.null_multiplier
    )
    exceeds_empty_pct = exceeds_percent(
        F.col("empty_string_count"), non_null_count(), thresholds.empty_pct
    )
    failed_checks = F.array(
        F.when(F.isnull("load_day"), "undated"),
        F.when(has_volume_anomaly, "row_count"),
        F.when(has_null_spike, format_message("null_drift:%s", name)),
        F.when(
            name.isin(list(non_empty_columns)) & exceeds_empty_pct,
            format_message("empty_strings:%s", name),
        ),
    )
    reasons = F.sort_array(
        F.array_distinct(F.array_compact(F.flatten(F.collect_list("found"))))
    )
    return (
        counts_df.withColumn("found", failed_checks)
        .groupBy("load_day", "row_count")
        .agg(reasons.alias("reasons"))
        .withColumn("published", F.size("reasons") == 0)
    )
