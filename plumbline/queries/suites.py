"""Queries that generate and run check suites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators import suggest
from plumbline.operators.findings import MEDIUM
from plumbline.operators.runs import latest_profile, get_latest_runs
from plumbline.plans import build, reporting, validation
from plumbline.queries import shop
from plumbline.queries.shop import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    PROFILES,
    RULES,
    read,
    read_tables,
)
from plumbline.schemas import COLUMN_KEY
from plumbline.sources.findings_csv import write_findings


def generate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the warehouse's suite from its two latest saved profiles, write it and read it back."""
    suite = reporting.generate_suite(
        read(spark, data_dir, PROFILES), shop.create_temp_store(spark)
    )
    return suite.drop("rule_id")


def profile_and_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile orders and customers, report findings against the snapshot, and generate the suite."""
    store = shop.create_temp_store(spark)
    reporting.save_rich_profile(
        shop.load_snapshot_warehouse(spark, data_dir), store, shop.SNAPSHOT_AT
    )
    audit = reporting.profile_and_generate(
        shop.load_live_warehouse(spark, data_dir), store, shop.AS_OF
    )
    return audit.rules.drop("rule_id", "rule_order")


def quick_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile 10% samples and return the generated rules with sample sizes and estimated quartiles."""
    store = shop.create_temp_store(spark)
    reporting.save_rich_profile(
        shop.load_snapshot_warehouse(spark, data_dir),
        store,
        shop.SNAPSHOT_AT,
        sample=0.1,
    )
    audit = reporting.profile_and_generate(
        shop.load_live_warehouse(spark, data_dir), store, shop.AS_OF, sample=0.1
    )
    is_outlier_rule = F.col("rule_kind") == "outliers"
    return audit.rules.join(store.rich_history.newest(1), COLUMN_KEY).select(
        *(
            *suggest.RULE_KEY,
            "sampled_rows",
            "baseline_pct",
            "threshold_multiplier",
            "max_pct",
        ),
        *(
            F.when(is_outlier_rule, F.col(quartile)).alias(quartile)
            for quartile in ("p25", "p75")
        ),
        *(
            "lower_bound",
            "upper_bound",
            "target_table",
            "target_column",
            "accepted_values",
        ),
    )


def suite_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules added, removed or changed by the latest saved profile."""
    return suggest.suite_changes(read(spark, data_dir, PROFILES))


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules from the latest saved profile without a baseline, as on a first run."""
    return suggest.suggest_rules(latest_profile(read(spark, data_dir, PROFILES))).drop(
        "rule_id"
    )


def suggest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest ``unique`` and ``not_null`` rules for each declared or inferred key."""
    key_profiles = latest_profile(read(spark, data_dir, PROFILES)).filter(
        suggest.is_key()
    )
    return suggest.suggest_rules(key_profiles).select(suggest.RULE_KEY)


def _get_suggested_rules(
    spark: SparkSession, data_dir: str, rule_kind: str, *argument_cols: str
) -> DataFrame:
    current, baseline = get_latest_runs(read(spark, data_dir, PROFILES), 2)
    rules = suggest.suggest_rules(current.rows, baseline.rows)
    return rules.filter(F.col("rule_kind") == rule_kind).select(
        *COLUMN_KEY, *argument_cols
    )


def suggest_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest columns that should never be null."""
    return _get_suggested_rules(spark, data_dir, "not_null")


def suggest_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a baseline null rate and drift threshold for each column that contains nulls."""
    return _get_suggested_rules(
        spark, data_dir, "null_drift", "baseline_pct", "threshold_multiplier"
    )


def suggest_empty_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a maximum percentage of empty strings for each column that contains them."""
    return _get_suggested_rules(spark, data_dir, "empty_strings", "max_pct")


def suggest_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest outlier bounds for each numeric column."""
    return _get_suggested_rules(
        spark, data_dir, "outliers", "lower_bound", "upper_bound"
    )


def suggest_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a referential integrity check for each declared foreign key."""
    return _get_suggested_rules(
        spark, data_dir, "orphans", "target_table", "target_column"
    )


def suggest_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest accepted values for each categorical column."""
    return _get_suggested_rules(spark, data_dir, "accepted_values", "accepted_values")


def run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop's hand-edited suite and return the result of each rule."""
    tables = read_tables(spark, data_dir, ORDERS, CUSTOMERS, PAYMENTS)
    result = validation.run_suite(
        read(spark, data_dir, RULES), tables, shop.create_temp_store(spark)
    )
    return result.rows.drop("defect")


def suite_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rows, values and rates that fail the shop's suite."""
    tables = read_tables(spark, data_dir, ORDERS, CUSTOMERS, PAYMENTS)
    return validation.store_failures(
        read(spark, data_dir, RULES), tables, shop.create_temp_store(spark)
    ).rows


def suggest_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current orders and customers against rules derived from the snapshot."""
    snapshot = shop.load_snapshot_warehouse(spark, data_dir)
    tables = read_tables(spark, data_dir, ORDERS, CUSTOMERS)
    store = shop.create_temp_store(spark)
    result = validation.suggest_and_validate(snapshot, shop.SNAPSHOT_AT, tables, store)
    return result.rows.drop("rule_id", "defect")


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the suite's row-level rules to the orders and return the quarantined rows."""
    tables = read_tables(spark, data_dir, ORDERS, CUSTOMERS)
    suite = read(spark, data_dir, RULES)
    return validation.quarantine_table(
        ORDERS, tables, suite, shop.create_temp_store(spark)
    ).quarantined


def build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build findings, history and baseline, check drift, run the suite and return one row per step."""
    store = shop.create_temp_store(spark)
    write_findings(read(spark, data_dir, shop.RAW_FINDINGS), store.findings_csv)
    with shop.new_database(spark) as database:
        store.keep_views_in(database)
        return build.build_and_test(
            store,
            runs=shop.load_warehouses_by_run(spark, data_dir),
            findings_csv=store.findings_csv,
            suite=read(spark, data_dir, RULES),
            tables=read_tables(spark, data_dir, ORDERS, CUSTOMERS, PAYMENTS),
            min_severity=MEDIUM,
        ).rows
