"""Shop and warehouse checks against baselines learned from historical data."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.learning import families, trends
from plumbline.learning.joint_outliers import find_multivariate_outliers
from plumbline.learning.severity import evaluate_latest_run
from plumbline.learning.shapes import shape_drift
from plumbline.operators.findings import parse_timestamped_findings
from plumbline.operators.runs import latest_profile
from plumbline.queries import shop
from plumbline.queries.shop import HISTORY, ORDER_MEASURES, ORDERS, read

# Chi-squared critical value for three degrees of freedom at p = 0.001.
OUTLIER_SCORE_THRESHOLD = 16.27


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each warehouse table's latest row count with its trend forecast."""
    return trends.forecast_row_counts(read(spark, folder, HISTORY))


def learned_null_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each warehouse column's latest null rate with a threshold learned from its history."""
    return trends.check_learned_null_thresholds(read(spark, folder, HISTORY))


def learned_value_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Find string formats in the live orders and customers that were rare or absent in the snapshot."""
    return shop.compare_snapshots(spark, folder, shape_drift)


def multivariate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outlier orders using the snapshot's joint distribution of amount, quantity and shipping fee."""
    snapshot_df = read(spark, folder, shop.SNAPSHOTS[ORDERS])
    orders_df = read(spark, folder, ORDERS).select("id", *ORDER_MEASURES)
    return find_multivariate_outliers(
        snapshot_df, orders_df, ORDER_MEASURES, OUTLIER_SCORE_THRESHOLD
    )


def severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the severity of the latest findings with a model trained on earlier findings."""
    return evaluate_latest_run(
        parse_timestamped_findings(read(spark, folder, shop.RAW_FINDINGS))
    )


def column_families(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each column in the latest saved profile into a family and report its atypical features."""
    return families.classify_column_families(
        latest_profile(read(spark, folder, shop.PROFILES))
    )
