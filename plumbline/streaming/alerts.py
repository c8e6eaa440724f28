"""Alerts from streams of profile rows and findings."""

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumbline.frames import union_all
from plumbline.functions.conditions import (
    NULL_MULTIPLIER,
    null_growth_ratio,
    is_null_spike,
)
from plumbline.functions.exact import Number
from plumbline.functions.values import null_to_false
from plumbline.operators.findings import (
    HIGH,
    parse_timestamped_findings,
    has_invalid_timestamp,
)
from plumbline.operators.runs import deduplicate_arrivals
from plumbline.schemas import COLUMN_KEY, HISTORY_KEY
from plumbline.scratch import stage
from plumbline.sources.history import ProfileHistory
from plumbline.sources.tables import KeyedTable
from plumbline.streaming.runner import Monitor, StreamRunner

_NUM_SALT_BUCKETS = 256
_NULL_RATE_COLUMNS = [*HISTORY_KEY, "null_pct"]


def null_drift_alerts(
    history: DataFrame, multiplier: Number = NULL_MULTIPLIER
) -> DataFrame:
    """Return all null spikes in a history, comparing each row with its column's previous row."""
    return (
        _flag_null_spikes(history.select(_NULL_RATE_COLUMNS), multiplier)
        .filter("is_spike")
        .drop("is_spike")
    )


def _column_history_window() -> WindowSpec:
    return Window.partitionBy(*COLUMN_KEY).orderBy("profiled_at")


def _flag_null_spikes(rates_df: DataFrame, multiplier: Number) -> DataFrame:
    null_pct_cols = F.col("current_null_pct"), F.col("baseline_null_pct")
    return rates_df.select(
        *(name for name in rates_df.columns if name != "null_pct"),
        F.lag("profiled_at").over(_column_history_window()).alias("baseline_at"),
        F.col("null_pct").alias("current_null_pct"),
        F.lag("null_pct").over(_column_history_window()).alias("baseline_null_pct"),
    ).withColumns(
        {
            "multiplier": null_growth_ratio(*null_pct_cols).cast("double"),
            "is_spike": null_to_false(is_null_spike(*null_pct_cols, multiplier)),
        }
    )


def _get_adjacent_null_rates(
    changed_df: DataFrame, history: ProfileHistory
) -> DataFrame:
    """Return null rates for the changed rows and at least each one's previous and next row.

    These are nearly always in the adjacent runs. More distant runs are scanned only if a column has
    no row in the adjacent runs, and only for those columns.
    """
    time_ranges = stage(
        changed_df.groupBy(*COLUMN_KEY).agg(
            F.min("profiled_at").alias("first"), F.max("profiled_at").alias("last")
        ),
        first=F.min("first"),
        last=F.max("last"),
    )
    runs = history.runs()
    start = max(runs.index(time_ranges.metrics["first"]) - 1, 0)
    end = runs.index(time_ranges.metrics["last"]) + 2

    def read_null_rates(columns_df: DataFrame, run_times: list[datetime]) -> DataFrame:
        return (
            history.read(run_times)
            .select(_NULL_RATE_COLUMNS)
            .join(columns_df, COLUMN_KEY)
        )

    run_time = F.col("profiled_at")
    column_window = Window.partitionBy(*COLUMN_KEY)
    gap_flags = {
        "lacks_earlier": (run_time == F.col("first"))
        & (run_time == F.min(run_time).over(column_window)),
        "lacks_later": (run_time == F.col("last"))
        & (run_time == F.max(run_time).over(column_window)),
    }
    adjacent = stage(
        read_null_rates(time_ranges.rows, runs[start:end]).withColumns(gap_flags),
        **{flag: F.count_if(flag) for flag in gap_flags},
    )
    rate_dfs = [adjacent.rows.select(_NULL_RATE_COLUMNS)]
    for flag, other_runs in (
        ("lacks_earlier", runs[:start]),
        ("lacks_later", runs[end:]),
    ):
        if other_runs and adjacent.metrics[flag]:
            rate_dfs.append(
                read_null_rates(
                    adjacent.rows.filter(flag).select(COLUMN_KEY), other_runs
                )
            )
    return union_all(rate_dfs)


def watch_null_drift(
    arrivals: DataFrame,
    watch: StreamRunner,
    history: ProfileHistory,
    multiplier: Number = NULL_MULTIPLIER,
) -> Monitor:
    """Upsert incoming profile rows into the history and keep its null drift alerts up to date.

    The state holds the latest version of each key, so an older version that arrives late is
    ignored. A correction or late run can also change the next row's result, so each changed row and
    its successor are re-evaluated, and alerts that no longer apply are deleted.
    """
    initial_alerts_df = null_drift_alerts(history.read(), multiplier)
    path = watch.path("null_drift_alerts")
    alerts = KeyedTable(
        arrivals.sparkSession, path, initial_alerts_df.schema, HISTORY_KEY
    )
    if not alerts.exists():
        alerts.replace(initial_alerts_df)

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        changed_df = history.merge(batch_df).select(
            *HISTORY_KEY, F.lit(True).alias("is_changed")
        )
        if changed_df.isEmpty():
            return
        is_affected = F.col("is_changed") | F.lag("is_changed").over(
            _column_history_window()
        )
        rates_df = _get_adjacent_null_rates(changed_df, history).join(
            changed_df, HISTORY_KEY, "left"
        )
        updates_df = _flag_null_spikes(
            rates_df.withColumn("is_due", is_affected), multiplier
        ).filter("is_due")
        alerts.upsert(updates_df, withdraw=~F.col("is_spike"))

    deduped_df = deduplicate_arrivals(arrivals)
    query = watch.for_each_batch(
        "null_drift_alerts", deduped_df, "update", upsert_alerts, large_state=True
    )
    return Monitor([query], alerts.read)


def watch_findings(lines: DataFrame, watch: StreamRunner) -> Monitor:
    """Aggregate HIGH findings from a CSV stream into one alert per UTC day, table and category.

    Findings are deduplicated by ID. Lines with an unparseable timestamp are appended to
    ``rejected_findings``.
    """
    alert_key = ["alert_day", "table_name", "category"]
    # Streaming deduplication has no map-side combine, so salt heavily duplicated keys to avoid skew.
    salt = F.pmod(F.spark_partition_id(), F.lit(_NUM_SALT_BUCKETS))
    daily_alerts_df = (
        parse_timestamped_findings(lines)
        .filter(F.col("severity") == HIGH)
        .select("finding_id", "detected_at", *alert_key[1:], salt.alias("salt"))
        .dropDuplicates(["finding_id", "salt"])
        .dropDuplicates(["finding_id"])
        .withColumn("alert_day", F.col("detected_at").cast("date"))
        .groupBy(*alert_key)
        .agg(
            F.count("*").alias("finding_count"),
            F.min("detected_at").alias("first_detected"),
        )
    )
    alerts = watch.upsert(
        "finding_alerts", daily_alerts_df, alert_key, large_state=True
    )
    rejected = watch.append("rejected_findings", lines.filter(has_invalid_timestamp()))
    return Monitor(alerts.queries + rejected.queries, alerts.read)
