"""Queries that generate, load and report findings."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.folders import Folder
from plumbline.operators import detection, findings
from plumbline.plans import reporting
from plumbline.plans.findings import load_findings, refresh_findings, upsert_issues
from plumbline.queries import shop
from plumbline.queries.shop import RAW_FINDINGS, read
from plumbline.schemas import COLUMN_KEY
from plumbline.sources.findings_csv import read_findings, write_findings
from plumbline.sources.warehouse import (
    CatalogWarehouse,
    ParquetWarehouse,
    parse_relations,
)


def profile_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report changes since the snapshot and foreign key violations for orders and customers."""
    store = shop.create_temp_store(spark)
    reporting.save_rich_profile(
        shop.load_snapshot_warehouse(spark, folder), store, shop.SNAPSHOT_AT
    )
    return reporting.profile_and_report(
        shop.load_live_warehouse(spark, folder), store, shop.AS_OF
    ).findings


def audit_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Register the shop's tables and keys in the catalog, report all findings and export a suite."""
    store = shop.create_temp_store(spark)
    reporting.save_rich_profile(
        shop.load_snapshot_warehouse(spark, folder), store, shop.SNAPSHOT_AT
    )
    with shop.new_database(spark) as database:
        warehouse = CatalogWarehouse(spark, database)
        for relation in parse_relations(read(spark, folder, shop.CATALOG)):
            if relation.name in (shop.ORDERS, shop.CUSTOMERS, shop.PAYMENTS):
                table_path = Folder(
                    spark, f"{folder}/{relation.name}.parquet"
                ).absolute()
                spark.catalog.createTable(
                    f"{database}.{relation.name}", table_path, "parquet"
                )
                warehouse.declare(relation)
        audit = reporting.profile_and_generate(
            warehouse,
            store,
            shop.AS_OF,
            scan_values=True,
            output=store.path("suite.jsonl"),
        )
    return audit.report.findings


def detect_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the findings table from the warehouse's latest profile run."""
    return refresh_findings(
        read(spark, folder, shop.HISTORY), shop.create_temp_store(spark)
    )


def detect_value_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return findings for outliers, malformed strings and stale dates in orders, customers and payments."""
    tables = shop.read_tables(spark, folder, shop.ORDERS, shop.CUSTOMERS, shop.PAYMENTS)
    return detection.build_findings_table(
        detection.value_findings(tables, shop.AS_OF), shop.AS_OF
    )


def findings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shop schema's foreign key violations as ten-column findings with IDs and a run timestamp."""
    warehouse = ParquetWarehouse(spark, folder, "shop")
    fk_findings_df = detection.detect_foreign_key_findings(
        warehouse.tables(), warehouse.relations(), warehouse.read
    )
    return detection.build_findings_table(fk_findings_df, shop.AS_OF)


def findings_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw findings to CSV and read them back."""
    path = shop.create_temp_store(spark).findings_csv
    write_findings(read(spark, folder, RAW_FINDINGS), path)
    return read_findings(spark, path)


def findings_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the typed table of HIGH and MEDIUM findings from the raw findings CSV."""
    store = shop.create_temp_store(spark)
    write_findings(read(spark, folder, RAW_FINDINGS), store.findings_csv)
    return load_findings(store.findings_csv, store, min_severity=findings.MEDIUM)


def findings_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw findings that have HIGH severity and a parseable timestamp."""
    timestamped_df = findings.parse_timestamped_findings(
        read(spark, folder, RAW_FINDINGS)
    )
    return findings.findings_by_severity(timestamped_df, findings.HIGH)


def findings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all raw findings by descending severity."""
    report_columns = ["finding_id", "severity", *COLUMN_KEY, "category", "message"]
    findings_df = findings.empty_strings_to_null(
        read(spark, folder, RAW_FINDINGS).select(report_columns)
    )
    return findings.findings_report(findings_df)


def findings_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the raw findings into dashboard counts."""
    return findings.findings_rollup(
        findings.parse_timestamped_findings(read(spark, folder, RAW_FINDINGS))
    )


def findings_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the issues table from previous runs, then upsert the latest run."""
    timestamped_df = findings.parse_timestamped_findings(
        read(spark, folder, RAW_FINDINGS)
    )
    store = shop.create_temp_store(spark)
    previous_runs_df, latest_run_df = findings.split_latest_run(timestamped_df)
    upsert_issues(previous_runs_df, store)
    return upsert_issues(latest_run_df, store)
