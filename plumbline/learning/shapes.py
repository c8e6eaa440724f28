"""Learn string column formats from a baseline snapshot and detect format drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.frames import create_local_df, select_columns
from plumbline.functions.patterns import shape
from plumbline.functions.values import is_text
from plumbline.operators.frequencies import with_column_metadata, value_frequencies
from plumbline.operators.snapshots import shared_columns

_SHAPE_KEY = ["column_name", "shape"]


def _compute_value_shapes(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute shapes on each column's distinct non-empty values to avoid repeated work."""
    tables = {"": select_columns(df, names)}
    values_df = with_column_metadata(value_frequencies(tables), tables).filter(
        F.col("value") != ""
    )
    return values_df.select(
        "column_name", shape(F.col("value")).alias("shape"), "value", "n_records"
    )


def learn_shapes(
    df: DataFrame,
    names: Sequence[str],
    min_shape_pct: int = 1,
    min_coverage_pct: int = 90,
) -> dict[str, list[str]]:
    """Return the frequent shapes of each named column that follows a small set of formats.

    A shape is frequent if it matches at least ``min_shape_pct`` percent of non-empty values, so a
    column has at most 100. Columns whose frequent shapes cover less than ``min_coverage_pct``
    percent are treated as free text and omitted.
    """
    counts_df = (
        _compute_value_shapes(df, names)
        .groupBy(_SHAPE_KEY)
        .agg(F.sum("n_records").alias("count"))
    )
    totals_df = counts_df.groupBy("column_name").agg(F.sum("count").alias("total"))
    frequent_shapes_df = (
        counts_df.join(F.broadcast(totals_df), "column_name")
        .filter(F.col("count") * 100 >= F.col("total") * min_shape_pct)
        .groupBy("column_name", "total")
        .agg(F.collect_list("shape").alias("shapes"), F.sum("count").alias("covered"))
        .filter(F.col("covered") * 100 >= F.col("total") * min_coverage_pct)
    )
    return {row.column_name: row.shapes for row in frequent_shapes_df.collect()}


def find_unusual_shapes(
    df: DataFrame, known_shapes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each unknown shape with its record count and its minimum value as an example."""
    pairs = [
        (name, pattern) for name, shapes in known_shapes.items() for pattern in shapes
    ]
    known_shapes_df = create_local_df(
        df.sparkSession, pairs, "column_name string, shape string"
    )
    return (
        _compute_value_shapes(df, list(known_shapes))
        .join(F.broadcast(known_shapes_df), _SHAPE_KEY, "left_anti")
        .groupBy(*_SHAPE_KEY)
        .agg(F.sum("n_records").alias("n_records"), F.min("value").alias("example"))
    )


def shape_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Find formats in the current snapshot that were rare or absent in the baseline."""
    string_cols = shared_columns(baseline, current, is_text)
    return find_unusual_shapes(current, learn_shapes(baseline, string_cols))
