"""Anomaly thresholds learned from table and column profile history, which has one row per run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.conditions import NULL_FLOOR_PCT
from plumbline.functions.exact import IQR_MULTIPLIER, to_hundredths
from plumbline.functions.times import timestamp_literal
from plumbline.operators.runs import get_latest_runs, table_row_counts
from plumbline.schemas import COLUMN_KEY

MIN_TRAINING_RUNS = 5


def forecast_row_counts(
    history: DataFrame, min_runs: int = MIN_TRAINING_RUNS
) -> DataFrame:
    """Compare each table's latest row count with a linear regression forecast from earlier runs.

    The tolerance is the largest of 3 residual standard errors, 1 percent of the forecast and 1 row.
    This allows for steady growth, which would otherwise require a loose fixed threshold.
    """
    latest_run_at = timestamp_literal(get_latest_runs(history, 1)[0].at)
    is_latest = F.col("profiled_at") == latest_run_at
    # Measure time relative to the latest run, so the regression intercept is the forecast.
    days = (F.col("profiled_at") - latest_run_at).cast("decimal(20,6)").cast(
        "double"
    ) / 86_400
    training_count = F.when(~is_latest, F.col("row_count"))
    table_window = Window.partitionBy("table_name")
    expected = F.col("expected_count")
    actual = F.col("actual_count")
    residual = training_count - expected - F.col("slope") * days
    std_error = F.sqrt(F.try_divide("squares", F.col("runs") - 2))
    tolerance = F.greatest(3 * std_error, F.abs(expected) / 100, F.lit(1.0))
    return (
        table_row_counts(history)
        .select(
            "*",
            F.regr_intercept(training_count, days)
            .over(table_window)
            .alias("expected_count"),
            F.regr_slope(training_count, days).over(table_window).alias("slope"),
        )
        .groupBy("table_name")
        .agg(
            F.max(F.when(is_latest, F.col("row_count"))).alias("actual_count"),
            F.max(expected).alias("expected_count"),
            F.count(training_count).alias("runs"),
            F.sum(residual * residual).alias("squares"),
        )
        .filter(actual.isNotNull() & (F.col("runs") >= min_runs))
        .select(
            "table_name",
            actual,
            expected,
            tolerance.alias("allowed_error"),
            (F.abs(actual - expected) > tolerance).alias("is_anomaly"),
        )
    )


def check_learned_null_thresholds(
    history: DataFrame, min_runs: int = MIN_TRAINING_RUNS
) -> DataFrame:
    """Compare each column's latest null rate with the upper IQR fence of its earlier rates.

    Unlike a threshold based on a multiple of the previous rate, this also detects a jump from zero.
    """
    is_latest = F.col("profiled_at") == timestamp_literal(
        get_latest_runs(history, 1)[0].at
    )
    # With rates in integer hundredths, quartiles and fences are multiples of 1/8, exact as doubles.
    null_rate = to_hundredths(F.col("null_pct"))
    training_rate = F.when(~is_latest, null_rate)
    p25, p50, p75 = (F.col("quartiles")[index] for index in range(3))
    threshold = F.greatest(
        p75 + (p75 - p25) * float(IQR_MULTIPLIER), F.lit(NULL_FLOOR_PCT * 100)
    )

    def as_pct(value: Column, name: str) -> Column:
        return (value / 100).alias(name)

    return (
        history.groupBy(*COLUMN_KEY)
        .agg(
            F.count(training_rate).alias("training_runs"),
            F.percentile(training_rate, [0.25, 0.5, 0.75]).alias("quartiles"),
            F.max(F.when(is_latest, null_rate)).alias("current"),
        )
        .filter(F.isnotnull("current") & (F.col("training_runs") >= min_runs))
        .select(
            *COLUMN_KEY,
            "training_runs",
            as_pct(p50, "usual_pct"),
            as_pct(threshold, "limit_pct"),
            as_pct(F.col("current"), "current_null_pct"),
            (F.col("current") > threshold).alias("is_anomaly"),
        )
    )
