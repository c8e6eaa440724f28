"""Standalone data quality checks on the shop's live tables."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.frames import for_each_table
from plumbline.operators import checks, outliers
from plumbline.queries import shop
from plumbline.queries.shop import CUSTOMERS, ORDERS, PAYMENTS, read, read_tables

BASELINE_NULL_PCTS = {
    "email": shop.EMAIL_NULL_PCT,
    "customer_id": 0.7,
    "shipping_fee": 0.2,
    "status": 0,
    "quantity": 0,
}
SIGNUP_SOURCES = ["web", "mobile", "referral", "organic"]


def check_null_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns in orders whose null rate is more than three times the baseline."""
    return checks.check_null_drift(read(spark, folder, ORDERS), BASELINE_NULL_PCTS)


def check_empty_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Find string columns in orders and customers with over 30 percent empty strings."""
    return for_each_table(
        read_tables(spark, folder, ORDERS, CUSTOMERS), checks.check_empty_strings
    )


def check_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find order amounts outside the accepted range."""
    return checks.check_outliers(
        read(spark, folder, ORDERS), "amount", *shop.AMOUNT_BOUNDS
    )


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer IDs in orders that have no matching customer."""
    orders_df = read(spark, folder, ORDERS)
    customers_df = read(spark, folder, CUSTOMERS)
    return checks.check_orphans(orders_df, "customer_id", customers_df, "id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order IDs."""
    return checks.check_unique(read(spark, folder, ORDERS), "id")


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with a null customer ID."""
    return checks.check_not_null(read(spark, folder, ORDERS), "customer_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find signup sources that are not among the accepted values."""
    customers_df = read(spark, folder, CUSTOMERS)
    return checks.check_accepted_values(customers_df, "signup_source", SIGNUP_SOURCES)


def detect_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Detect email, UUID and URL columns and count their malformed values."""
    tables = read_tables(spark, folder, ORDERS, CUSTOMERS, PAYMENTS)
    return for_each_table(tables, checks.detect_patterns)


def check_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Find malformed email addresses in orders."""
    return checks.check_pattern(read(spark, folder, ORDERS), "email", "email")


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale date and timestamp columns with no value in the last 48 hours."""
    tables = read_tables(spark, folder, ORDERS, CUSTOMERS, PAYMENTS, shop.TRAITS)
    return for_each_table(tables, lambda df: checks.data_freshness(df, shop.AS_OF))


def outlier_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute IQR bounds and outlier counts for every numeric column in orders and customers."""
    return outliers.outlier_scan(read_tables(spark, folder, ORDERS, CUSTOMERS))


def stable_outlier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bounds for the order measures that are not inflated by the outliers themselves."""
    return outliers.stable_outlier_bounds(
        read(spark, folder, ORDERS).select(shop.ORDER_MEASURES)
    )
