"""Table loaders and settings shared by the shop queries."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.folders import TemporaryFolder
from plumbline.frames import union_all
from plumbline.functions.values import sql_text
from plumbline.scratch import new_scratch_path
from plumbline.sources.store import Store
from plumbline.sources.warehouse import (
    DataFrameWarehouse,
    read_parquet_table,
    parse_relations,
)

# As-of timestamps for the live tables and their earlier snapshots.
AS_OF = datetime(2025, 4, 1)
SNAPSHOT_AT = datetime(2025, 3, 10)

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
PAYMENTS = "shop_payments"
TRAITS = "staging_traits"
SNAPSHOTS = {ORDERS: "prev_orders", CUSTOMERS: "prev_customers"}

HISTORY = "dq_history"
PROFILES = "dq_profiles"
ARRIVALS = "dq_arrivals"
RAW_FINDINGS = "dq_findings_raw"
RULES = "dq_rules"
CATALOG = "dq_catalog"

# Valid range for amounts, and the baseline null percentage for order emails.
AMOUNT_BOUNDS = (-110, 210)
EMAIL_NULL_PCT = 0.1

ORDER_MEASURES = ["amount", "quantity", "shipping_fee"]

read = read_parquet_table


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {name: read(spark, folder, name) for name in names}


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store that exists for the lifetime of the Spark application."""
    return Store(spark, TemporaryFolder(spark, new_scratch_path(spark, "store")).path)


@contextmanager
def new_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty session catalog database for views and external tables, and drop it on exit."""
    name = f"plumbline_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {sql_text(new_scratch_path(spark, 'database'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def load_live_warehouse(spark: SparkSession, folder: str) -> DataFrameWarehouse:
    """Load the live orders and customers tables with their declared keys."""
    relations = parse_relations(
        read(spark, folder, CATALOG).filter(F.col("table_name").isin(*SNAPSHOTS))
    )
    tables = read_tables(spark, folder, ORDERS, CUSTOMERS)
    return DataFrameWarehouse(
        tables, relations, read_other=partial(read, spark, folder)
    )


def read_snapshot_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the orders and customers snapshots, keyed by live table name."""
    return {
        name: read(spark, folder, snapshot_name)
        for name, snapshot_name in SNAPSHOTS.items()
    }


def load_snapshot_warehouse(spark: SparkSession, folder: str) -> DataFrameWarehouse:
    """Load the snapshot tables and their declared keys under the live table names."""
    live_names = {snapshot_name: name for name, snapshot_name in SNAPSHOTS.items()}
    relations = parse_relations(
        read(spark, folder, CATALOG).filter(F.col("table_name").isin(*live_names))
    )
    return DataFrameWarehouse(
        read_snapshot_tables(spark, folder),
        [rel.renamed(live_names) for rel in relations],
    )


def load_warehouses_by_run(
    spark: SparkSession, folder: str
) -> dict[datetime, DataFrameWarehouse]:
    """Load snapshot and live warehouses of ``orders`` and ``customers``, keyed by run timestamp."""

    def build_warehouse(tables: dict[str, DataFrame]) -> DataFrameWarehouse:
        return DataFrameWarehouse(
            {name.removeprefix("shop_"): df for name, df in tables.items()}
        )

    return {
        SNAPSHOT_AT: build_warehouse(read_snapshot_tables(spark, folder)),
        AS_OF: build_warehouse(read_tables(spark, folder, *SNAPSHOTS)),
    }


def compare_snapshots(
    spark: SparkSession,
    folder: str,
    compare: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Compare each snapshot with its live table and union the results, adding a ``table_name`` column."""
    return union_all(
        compare(snapshot_df, read(spark, folder, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, snapshot_df in read_snapshot_tables(spark, folder).items()
    )
