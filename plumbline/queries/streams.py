"""The shop's streaming checks, each replayed over the stored tables with restarts in between."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.conditions import (
    EMPTY_PCT,
    NULL_MULTIPLIER,
    is_out_of_bounds,
    is_rate_above,
)
from plumbline.functions.exact import as_decimal, percent
from plumbline.functions.patterns import violates_pattern
from plumbline.functions.values import null_to_false
from plumbline.queries import shop
from plumbline.queries.shop import AMOUNT_BOUNDS, CUSTOMERS, ORDERS, PAYMENTS, read
from plumbline.streaming.alerts import watch_findings, watch_null_drift
from plumbline.streaming.feeds import CSV, replay
from plumbline.streaming.keys import (
    PARENT_LATE,
    watch_orphans,
    watch_parents,
    watch_unique,
)
from plumbline.streaming.profiles import watch_hours, watch_load_gaps, watch_profile
from plumbline.streaming.routing import watch_rows


def stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running profile of the orders stream."""
    return replay([read(spark, data_dir, ORDERS)], watch_profile)


def stream_window_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for null emails, empty statuses and outlier amounts in hourly event-time windows."""
    row_count = F.count("*")
    null_emails = F.count_if(F.isnull("email"))
    empty_statuses = F.count_if(F.col("status") == "")
    max_null_pct = as_decimal(shop.EMAIL_NULL_PCT) * NULL_MULTIPLIER
    metrics = {
        "null_emails": null_emails,
        "empty_statuses": empty_statuses,
        "outlier_amounts": F.count_if(
            is_out_of_bounds(F.col("amount"), *AMOUNT_BOUNDS)
        ),
        "email_null_pct": percent(null_emails, row_count).cast("double"),
        "null_drift": is_rate_above(null_emails, row_count, max_null_pct),
        "empty_strings": null_to_false(
            is_rate_above(empty_statuses, F.count("status"), EMPTY_PCT)
        ),
    }
    orders = read(spark, data_dir, ORDERS).select(
        "created_at", "email", "status", "amount"
    )
    return replay(
        [orders], partial(watch_hours, happened_at="created_at", measures=metrics)
    )


def stream_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids in the stream."""
    orders = read(spark, data_dir, ORDERS).select("id", "loaded_at")
    return replay([orders], partial(watch_unique, key="id", loaded_at="loaded_at"))


def stream_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with no matching customer, by load day and customer id."""
    customers = read(spark, data_dir, CUSTOMERS)
    check = partial(
        watch_orphans, name="customer_id", target=customers, target_name="id"
    )
    load_day = F.col("loaded_at").cast("date").alias("load_day")
    return (
        replay([read(spark, data_dir, ORDERS)], check)
        .groupBy(load_day, F.col("customer_id").alias("orphaned_value"))
        .agg(F.count("*").alias("orphaned_count"))
    )


def stream_unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose order is missing or arrived more than an hour after the payment."""
    parent_id = F.col("order_id").alias("parent_id")
    payments = read(spark, data_dir, PAYMENTS).select("id", parent_id, "loaded_at")
    orders = read(spark, data_dir, ORDERS).select("id", "loaded_at")
    is_late = F.col("violation_type") == PARENT_LATE
    return replay(
        [payments, orders], partial(watch_parents, grace=timedelta(hours=1))
    ).select(
        F.col("id").alias("payment_id"),
        F.col("parent_id").alias("order_id"),
        F.col("loaded_at").alias("payment_loaded_at"),
        F.col("parent_loaded_at").alias("order_loaded_at"),
        F.when(is_late, "order_late")
        .otherwise("order_missing")
        .alias("violation_type"),
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined payments with their failure reasons."""
    failure_conditions = {
        "order_id_null": F.isnull("order_id"),
        "amount_outlier": is_out_of_bounds(F.col("amount"), *AMOUNT_BOUNDS),
        "fx_rate_outlier": is_out_of_bounds(F.col("fx_rate"), 0, 10),
        "txn_ref_pattern": violates_pattern(F.col("txn_ref"), "uuid"),
    }
    quarantined = replay(
        [read(spark, data_dir, PAYMENTS)],
        partial(watch_rows, faults=failure_conditions),
    )
    return quarantined.select(
        "id", "order_id", "amount", "txn_ref", "loaded_at", "reasons"
    )


def stream_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find load gaps longer than 48 hours in each order channel."""
    orders = read(spark, data_dir, ORDERS).select("channel", "loaded_at")
    check = partial(
        watch_load_gaps, feed="channel", loaded_at="loaded_at", until=shop.AS_OF
    )
    return replay([orders], check)


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the workers' profiles into a copy of the history and return the null drift alerts."""
    history = shop.create_temp_store(spark).history
    history.merge(read(spark, data_dir, shop.HISTORY))
    return replay(
        [read(spark, data_dir, shop.ARRIVALS)],
        partial(watch_null_drift, history=history),
    )


def stream_findings_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate daily alerts for HIGH severity findings from a stream of CSV files."""
    return replay(
        [read(spark, data_dir, shop.RAW_FINDINGS)], watch_findings, file_format=CSV
    )
