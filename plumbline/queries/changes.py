"""Change detection for the shop's tables, between daily loads and against the snapshot."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import reconciliation, snapshots
from plumbline.plans import loads
from plumbline.queries import shop
from plumbline.queries.shop import ORDERS, read


def profile_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Profile orders by load day: backfill the earlier days, then add the latest day incrementally."""
    orders_df = read(spark, folder, ORDERS)
    path = shop.create_temp_store(spark).path("daily_profiles")
    load_day = F.col("loaded_at").cast("date")
    latest_day = F.lit(orders_df.agg(F.max(load_day)).first()[0])
    loads.profile_new_days(orders_df.filter(load_day < latest_day), "loaded_at", path)
    return loads.profile_new_days(orders_df, "loaded_at", path)


def gate_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily order loads that pass the day-over-day quality gate and return each day's result."""
    orders_df = read(spark, folder, ORDERS)
    store = shop.create_temp_store(spark)
    gate_result = loads.gate_daily_loads(
        orders_df, "loaded_at", store, never_empty=["status", "email"]
    )
    return gate_result.verdicts


def null_drift_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare null rates in orders by channel to find the source of a spike."""
    baseline_df = read(spark, folder, shop.SNAPSHOTS[ORDERS])
    current_df = read(spark, folder, ORDERS)
    return snapshots.null_drift_by_segment(baseline_df, current_df, "channel")


def value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report categorical values that were added, were removed or changed in relative frequency."""
    return shop.compare_snapshots(spark, folder, snapshots.value_drift)


def row_change_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the row count changes in orders and customers by cause."""
    return shop.compare_snapshots(
        spark, folder, partial(snapshots.row_change_breakdown, key="id")
    )


def cell_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count values in orders and customers that were nulled, populated or updated since the snapshot."""
    return shop.compare_snapshots(
        spark, folder, partial(reconciliation.cell_changes, key="id")
    )


def distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the distribution drift of each numeric column since the snapshot."""
    return shop.compare_snapshots(spark, folder, reconciliation.distribution_drift)
