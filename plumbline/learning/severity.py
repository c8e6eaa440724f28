"""Predict the severity of findings from previously labelled findings.

Severity depends mostly on a finding's category and the ratio of its current to its baseline value.
The model buckets that ratio on a log scale and scores each severity by its frequency in the
category and bucket. It uses only counts, so it trains in a single aggregation and is independent of
partitioning and row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.exact import is_finite
from plumbline.functions.values import make_struct
from plumbline.operators.findings import SEVERITIES, split_latest_run
from plumbline.operators.joins import lookup
from plumbline.scratch import stage

_BANDS_PER_DOUBLING = 6

# Smoothing weights (pseudo-counts) for the label distributions of nearby buckets, the category and
# all findings. They determine the prediction when a bucket has few or no labelled findings.
_NEARBY_VOTES = 2.0
_CATEGORY_VOTES = 1.0
_OVERALL_VOTES = 0.001


def _feature_bucket() -> Column:
    """Build a finding's feature struct: category, non-null flags and bucketed value ratio."""
    current, baseline = (F.col(f"{prefix}_value") for prefix in ("current", "baseline"))
    log_ratio = F.log2(
        F.try_divide(current.try_cast("double"), baseline.try_cast("double"))
    )
    return make_struct(
        category=F.col("category"),
        has_current=current.isNotNull(),
        has_baseline=baseline.isNotNull(),
        band=F.when(is_finite(log_ratio), F.floor(log_ratio * _BANDS_PER_DOUBLING)),
    )


def predict_severity(training_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """The findings with a ``predicted_severity``; LOW if no training row has a label."""
    labelled_df = training_df.select(_feature_bucket().alias("cell"), "severity")
    inference_df = findings_df.withColumn("cell", _feature_bucket())
    label_counts = stage(
        labelled_df.unionByName(inference_df.select("cell"), allowMissingColumns=True)
        .groupBy("cell")
        .agg(
            *(
                F.count_if(F.col("severity") == label).alias(label)
                for label in SEVERITIES
            )
        ),
        **{label: F.ifnull(F.sum(label), F.lit(0)) for label in SEVERITIES},
    )
    category_window = Window.partitionBy("cell.category")
    radius = _BANDS_PER_DOUBLING // 2
    nearby_window = category_window.orderBy("cell.band").rangeBetween(-radius, radius)

    def label_fraction(label: str, window: Window) -> Column:
        total = F.sum(sum(map(F.col, SEVERITIES))).over(window)
        return F.ifnull(F.try_divide(F.sum(label).over(window), total), F.lit(0))

    def score_label(label: str) -> Column:
        prior = label_counts.metrics[label] / max(1, sum(label_counts.metrics.values()))
        return (
            F.col(label)
            + label_fraction(label, nearby_window) * _NEARBY_VOTES
            + label_fraction(label, category_window) * _CATEGORY_VOTES
            + prior * _OVERALL_VOTES
        )

    # Break ties by choosing the lower severity.
    candidates = [
        make_struct(score=score_label(label), mildness=F.lit(rank), label=F.lit(label))
        for rank, label in enumerate(SEVERITIES)
    ]
    predictions_df = label_counts.rows.select(
        "cell", F.greatest(*candidates)["label"].alias("predicted_severity")
    )
    return lookup(inference_df, label_counts.reduced_to(predictions_df), "cell").drop(
        "cell"
    )


def evaluate_latest_run(findings_df: DataFrame) -> DataFrame:
    """Train on earlier runs and return the actual and predicted severities for the latest run."""
    input_cols = [
        "finding_id",
        "severity",
        "category",
        "current_value",
        "baseline_value",
    ]
    training_df, latest_df = (
        df.select(input_cols).distinct() for df in split_latest_run(findings_df)
    )
    label = F.when(F.col("severity").isin(*SEVERITIES), F.col("severity"))
    predictions_df = predict_severity(training_df, latest_df)
    return predictions_df.select(
        "finding_id", label.alias("given_severity"), "predicted_severity"
    )
