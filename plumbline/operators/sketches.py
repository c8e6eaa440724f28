"""Approximate statistics from bounded-size sketches, in one scan without shuffling raw values."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from plumbline.frames import get_column_names_by_type
from plumbline.functions.exact import iqr_bounds
from plumbline.functions.values import (
    column,
    is_integer,
    is_nested,
    is_numeric,
    is_text,
)
from plumbline.operators.percentiles import PERCENTILES
from plumbline.operators.tallies import aggregate_columns

# 2^14 HyperLogLog registers: 16 KB and a standard error of 0.8 percent.
_LOG2_REGISTERS = 14


def hashed(value: str, kind: DataType) -> str:
    """Build a SQL expression that hashes a value for an HLL sketch, preserving nulls.

    Hashing is needed because the sketch supports few types and ignores empty strings. Nested
    values are serialized to JSON first, because ``xxhash64`` skips nulls inside them.
    """
    hash_input = f"to_json(array({value}))" if is_nested(kind) else value
    return f"if({value} IS NULL, NULL, xxhash64({hash_input}))"


def _hll_sketch_sql(hash_expr: str) -> str:
    return f"hll_sketch_agg({hash_expr}, {_LOG2_REGISTERS})"


def distinct_estimate(hash_expr: str) -> str:
    """Build a SQL expression for the approximate distinct count, capped at the non-null count."""
    return (
        f"least(count({hash_expr}), hll_sketch_estimate({_hll_sketch_sql(hash_expr)}))"
    )


def estimate_distinct(table: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null_count`` and its ``distinct_estimate``."""

    def build_aggregates(value: str, _: DataType) -> dict[str, str]:
        return {
            "non_null_count": f"count({value})",
            "distinct_estimate": distinct_estimate(value),
        }

    return aggregate_columns(table, build_aggregates, prepare=hashed).drop("row_count")


def daily_sketches(table: DataFrame, loaded_at: str, names: Iterable[str]) -> DataFrame:
    """Compute a non-null count and HLL sketch per load day and column, for ``roll_up_distinct``."""

    def build_aggregates(value: str, _: DataType) -> dict[str, str]:
        return {"non_null_count": f"count({value})", "sketch": _hll_sketch_sql(value)}

    load_day = {"load_day": column(loaded_at).cast("date")}
    return aggregate_columns(
        table, build_aggregates, names, by=load_day, prepare=hashed
    ).drop("row_count")


def roll_up_distinct(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct counts from daily sketches."""
    day_window = Window.partitionBy("column_name").orderBy(F.unix_date("load_day"))

    def estimate_since(start: int) -> Column:
        range_window = day_window.rangeBetween(start, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(range_window))

    return sketches_df.select(
        "load_day",
        "column_name",
        "non_null_count",
        F.least("non_null_count", F.hll_sketch_estimate("sketch")).alias(
            "day_distinct"
        ),
        estimate_since(-6).alias("week_distinct"),
        estimate_since(Window.unboundedPreceding).alias("to_date_distinct"),
    )


def estimate_percentiles(table: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles and outlier bounds from each numeric column's finite values.

    Each percentile is an actual column value whose rank is off by at most ``rank_error * n``.
    """
    quantiles_sql = ", ".join(
        str(percentile / 100) for percentile in PERCENTILES.values()
    )

    def nullify_non_finite(value: str, kind: DataType) -> str:
        # Zero times infinity is NaN, so a single nanvl excludes both infinities and NaN.
        is_float = isinstance(kind, (FloatType, DoubleType))
        return (
            f"nanvl({value} + {value} * 0D, NULL)" if is_float else f"double({value})"
        )

    def build_aggregates(value: str, _: DataType) -> dict[str, str]:
        percentiles_sql = f"percentile_approx({value}, array({quantiles_sql}), {round(1 / rank_error)})"
        return {"value_count": f"count({value})", "found": percentiles_sql}

    percentile_columns = [
        F.col("found")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    lower, upper = iqr_bounds(F.col("p25"), F.col("p75"))
    return (
        aggregate_columns(
            table,
            build_aggregates,
            get_column_names_by_type(table, is_numeric),
            prepare=nullify_non_finite,
        )
        .select("column_name", "value_count", *percentile_columns)
        .withColumns({"lower_bound": lower, "upper_bound": upper})
    )


def find_frequent_values(table: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find placeholders and hot keys in string and integer columns with a frequent-items sketch.

    Returns every value that makes up at least ``min_support`` of its column's non-null values,
    and none below half that threshold. The count error is less than a tenth of the threshold.
    """
    # The sketch's error is at most 3.5 / max_tracked of the values. Request one extra item for null.
    max_tracked = round(40 / min_support)
    k = round(2 / min_support) + 1

    def build_aggregates(value: str, _: DataType) -> dict[str, str]:
        top_k_sql = f"approx_top_k({value}, {k}, {max_tracked})"
        cast_sql = (
            f"cast({top_k_sql} AS array<struct<value: string, count_estimate: bigint>>)"
        )
        return {"non_null_count": f"count({value})", "top": cast_sql}

    names = get_column_names_by_type(
        table, lambda kind: is_text(kind) or is_integer(kind)
    )
    is_frequent = F.col("count_estimate") >= F.col("non_null_count") * (
        0.75 * min_support
    )
    return (
        aggregate_columns(table, build_aggregates, names)
        .select("column_name", F.inline("top"), "non_null_count")
        .filter(F.isnotnull("value") & is_frequent)
    )
