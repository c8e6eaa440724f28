"""Exact profiles of the shop's tables."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.frames import for_each_table
from plumbline.functions.times import timestamp_literal
from plumbline.operators.nested import profile_nested
from plumbline.operators.percentiles import PERCENTILES, exact_percentiles
from plumbline.operators.profile import profile_tables, top_values, with_uniqueness
from plumbline.operators.rich_profile import rich_profile
from plumbline.operators.tallies import count_profile, non_null_count
from plumbline.plans.profiling import begin_profile, continue_profile, run_profile
from plumbline.queries import shop
from plumbline.queries.shop import AS_OF, CUSTOMERS, ORDERS, PAYMENTS, read, read_tables
from plumbline.schemas import COLUMN_KEY, COLUMN_STATISTICS, KEY_FLAGS
from plumbline.sources.store import Store
from plumbline.sources.warehouse import ParquetWarehouse


def profile_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly shop schema profile, save it to a copy of the history and return the new rows."""
    store = shop.create_temp_store(spark)
    store.history.merge(read(spark, folder, shop.HISTORY))
    return run_profile(ParquetWarehouse(spark, folder, "shop"), store, AS_OF)


def profile_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Profile half of the mart schema, then resume using only the state persisted in the store."""
    mart = ParquetWarehouse(spark, folder, "mart")
    store = shop.create_temp_store(spark)
    begin_profile(mart, store, AS_OF)
    continue_profile(mart, store, max_tables=len(mart.monitored()) // 2)

    reopened_store = Store(spark, store.folder)
    continue_profile(mart, reopened_store)
    return reopened_store.history.read()


def profile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all base tables in the archive schema with one run timestamp, without saving results."""
    profile_df = profile_tables(ParquetWarehouse(spark, folder, "archive").tables())
    return profile_df.withColumn("profiled_at", timestamp_literal(shop.SNAPSHOT_AT))


def profile_excluding(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the shop schema, excluding staging models and payments without reading them."""
    warehouse = ParquetWarehouse(spark, folder, "shop")
    return profile_tables(warehouse.tables(exclude="staging_*, *_payment?, SHOP_*"))


def profile_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Profile tables from four schemas in one run; qualified names distinguish the ``orders`` tables."""
    sources = {
        "shop.orders": ORDERS,
        "archive.orders": shop.SNAPSHOTS[ORDERS],
        "mart.orders": "orders",
        "content.documents": "documents",
        "content.embeddings": "embeddings",
    }
    return profile_tables(
        {name: read(spark, folder, table) for name, table in sources.items()}
    )


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the payments table, treating array, struct, map and binary values as atomic."""
    profile_df = profile_tables(read_tables(spark, folder, PAYMENTS))
    return profile_df.withColumn("profiled_at", timestamp_literal(AS_OF))


def profile_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all 200 columns of the customer traits table."""
    return profile_tables(read_tables(spark, folder, shop.TRAITS))


def profile_nested_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and empty strings in the payments table's nested card, tag and attribute fields."""
    return profile_nested(read(spark, folder, PAYMENTS))


def _select_count_statistics(
    spark: SparkSession, folder: str, *statistics: str
) -> DataFrame:
    tables = read_tables(spark, folder, ORDERS, CUSTOMERS, PAYMENTS)
    return for_each_table(tables, count_profile).select(*COLUMN_KEY, *statistics)


def profile_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table row count for each column without reading any column data."""
    return _select_count_statistics(spark, folder, "row_count")


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's null count and percentage."""
    return _select_count_statistics(spark, folder, "null_count", "null_pct")


def profile_numeric_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's minimum and maximum, or null for non-numeric columns."""
    return _select_count_statistics(spark, folder, "min_value", "max_value")


def profile_empty_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Count empty strings in each column. Whitespace-only strings do not count as empty."""
    return _select_count_statistics(spark, folder, "empty_string_count")


def profile_empty_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's empty string count as a percentage of its non-null values."""
    return _select_count_statistics(spark, folder, "empty_string_pct")


def profile_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's exact distinct count, excluding nulls."""
    tables = read_tables(spark, folder, ORDERS, CUSTOMERS, PAYMENTS)
    return profile_tables(tables).select(*COLUMN_KEY, "distinct_count")


def profile_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Return uniqueness metrics for each column to help identify candidate keys."""
    tables = read_tables(spark, folder, ORDERS, CUSTOMERS, shop.SNAPSHOTS[CUSTOMERS])
    non_null_count_col = non_null_count().alias("non_null_count")
    profile_df = with_uniqueness(profile_tables(tables))
    return profile_df.select(
        *COLUMN_KEY, non_null_count_col, "distinct_count", "distinct_pct", "is_unique"
    )


def profile_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles and the 95th percentile for numeric columns in orders and payments."""
    return exact_percentiles(read_tables(spark, folder, ORDERS, PAYMENTS))


def profile_top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most common values in each column of the orders table."""
    return top_values(read_tables(spark, folder, ORDERS)).drop("table_name")


def profile_rich(spark: SparkSession, folder: str) -> DataFrame:
    """Profile orders and customers with all statistics and key metadata needed for rule generation."""
    warehouse = shop.load_live_warehouse(spark, folder)
    return rich_profile(warehouse.tables(), warehouse.relations()).select(
        *COLUMN_STATISTICS.names,
        "distinct_pct",
        "empty_string_pct",
        "is_unique",
        *PERCENTILES,
        "most_common_values",
        *KEY_FLAGS.names[len(COLUMN_KEY) :],
    )
