"""Low-cost approximations with known error bounds, for tables too large for exact nightly profiling."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.frames import for_each_table
from plumbline.operators import sketches
from plumbline.operators.keys import screen_orphans
from plumbline.operators.profile import profile_sample
from plumbline.plans.loads import sketch_new_days
from plumbline.plans.reporting import save_rich_profile
from plumbline.queries.shop import (
    AS_OF,
    ORDERS,
    PAYMENTS,
    TRAITS,
    load_live_warehouse,
    create_temp_store,
    read,
    read_tables,
)


def profile_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Profile orders using a deterministic 10 percent sample."""
    return profile_sample(read(spark, folder, ORDERS), fraction=0.1).drop(
        "data_type", "null_count"
    )


def profile_rich_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Save a quick rich profile of orders and customers using a 10 percent sample of each."""
    return save_rich_profile(
        load_live_warehouse(spark, folder), create_temp_store(spark), AS_OF, sample=0.1
    )


def approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of every column in orders and customer traits."""
    return for_each_table(
        read_tables(spark, folder, ORDERS, TRAITS), sketches.estimate_distinct
    )


def approx_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles and outlier bounds for numeric columns in orders and customer traits."""
    return for_each_table(
        read_tables(spark, folder, ORDERS, TRAITS), sketches.estimate_percentiles
    )


def approx_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find values with a frequency of at least 1 percent in each column of orders."""
    return sketches.find_frequent_values(read(spark, folder, ORDERS))


def approx_distinct_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct orders, customers and emails per day, per week and to date from stored daily sketches."""
    orders_df = read(spark, folder, ORDERS)
    path = create_temp_store(spark).path("daily_sketches")
    daily_sketches_df = sketch_new_days(
        orders_df, "loaded_at", ["id", "customer_id", "email"], path
    )
    return sketches.roll_up_distinct(daily_sketches_df)


def approx_orphan_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen payments for orphaned order IDs using a single shuffle."""
    payments_df = read(spark, folder, PAYMENTS)
    orders_df = read(spark, folder, ORDERS)
    return screen_orphans(payments_df, "order_id", orders_df, "id")
