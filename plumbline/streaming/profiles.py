"""Running statistics of a stream."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plumbline.functions.conditions import STALE_HOURS
from plumbline.functions.times import (
    epoch_hours,
    truncate_to_hour,
    hours_between,
    timestamp_literal,
)
from plumbline.functions.values import column
from plumbline.operators.sketches import distinct_estimate, hashed
from plumbline.operators.tallies import basic_measures, null_pct, aggregate_columns
from plumbline.streaming.runner import Monitor, StreamRunner


def watch_profile(rows: DataFrame, watch: StreamRunner) -> Monitor:
    """Maintain a running profile of all rows. State is a few counts and one sketch per column."""

    def build_measures(value_expr: str, data_type: DataType) -> dict[str, str]:
        estimate = distinct_estimate(hashed(value_expr, data_type))
        return {**basic_measures(value_expr, data_type), "distinct_estimate": estimate}

    def finalize_profile(totals_df: DataFrame) -> DataFrame:
        leading_cols = ["column_name", "row_count", "null_count"]
        other_cols = [name for name in totals_df.columns if name not in leading_cols]
        return totals_df.filter(F.col("row_count") > 0).select(
            *leading_cols, null_pct(), *other_cols
        )

    return watch.replace(
        "running_profile", aggregate_columns(rows, build_measures), finalize_profile
    )


def watch_hours(
    rows: DataFrame,
    watch: StreamRunner,
    happened_at: str,
    measures: Mapping[str, Column],
) -> Monitor:
    """Maintain the given aggregates per event-time hour. Late rows update their original window."""
    hourly_df = (
        rows.filter(column(happened_at).isNotNull())
        .groupBy(truncate_to_hour(column(happened_at)).alias("window_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(m.alias(name) for name, m in measures.items())
        )
    )
    return watch.upsert("hourly_checks", hourly_df, ["window_start"], large_state=False)


def watch_load_gaps(
    rows: DataFrame,
    watch: StreamRunner,
    feed: str,
    loaded_at: str,
    until: datetime | None = None,
    max_hours: int = STALE_HOURS,
) -> Monitor:
    """Maintain a table of load gaps longer than ``max_hours`` per value of the ``feed`` column.

    A feed's trailing gap runs from its last load to ``until``. This defaults to the read time, so
    the gap grows even when all feeds are idle and no micro-batch runs. The state holds the first
    and last load per feed and time bucket. Buckets are too short to contain a reportable gap, so
    this is enough to split a gap when a late row arrives.
    """
    load_time = column(loaded_at)
    in_scope = (
        load_time.isNotNull()
        if until is None
        else load_time <= timestamp_literal(until)
    )
    buckets_df = (
        rows.filter(column(feed).isNotNull() & in_scope)
        .groupBy(
            column(feed),
            F.floor(epoch_hours(load_time) / (max_hours + 1)).alias("span"),
        )
        .agg(
            F.min(load_time).alias("first_loaded"),
            F.max(load_time).alias("last_loaded"),
        )
    )

    exceeds_threshold = F.col("gap_hours") > max_hours
    is_open_ended = F.isnull("resumed_at") & F.lit(until is None)

    def with_gap_hours(gaps_df: DataFrame) -> DataFrame:
        gap_end = F.ifnull("resumed_at", timestamp_literal(until or datetime.now(UTC)))
        return gaps_df.withColumn(
            "gap_hours", hours_between(F.col("last_loaded"), gap_end)
        )

    def find_gaps(loads_df: DataFrame) -> DataFrame:
        next_load = F.lead("first_loaded").over(
            Window.partitionBy(column(feed)).orderBy("span")
        )
        gaps_df = loads_df.select(
            column(feed), "last_loaded", next_load.alias("resumed_at")
        )
        return with_gap_hours(gaps_df).filter(exceeds_threshold | is_open_ended)

    monitor = watch.replace("load_gaps", buckets_df, find_gaps)
    return Monitor(
        monitor.queries,
        lambda: with_gap_hours(monitor.read()).filter(exceeds_threshold),
    )
