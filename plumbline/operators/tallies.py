"""Per-column aggregates with fixed-size state, which avoid shuffling raw values."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from plumbline.frames import union_all, with_comparable_columns
from plumbline.functions.exact import percent_column
from plumbline.functions.values import is_numeric, is_text, quoted, string_array_literal
from plumbline.operators.frequencies import COLUMNS_PER_SCAN

# Maps a column's SQL expression and data type to named SQL aggregates. A SQL string reaches the JVM
# in one Py4J call, whereas Column objects for a 200-column table would need tens of thousands.
Measures = Callable[[str, DataType], dict[str, str]]


def aggregate_columns(
    table: DataFrame,
    measures: Measures,
    names: Iterable[str] | None = None,
    by: Mapping[str, Column] | None = None,
    prepare: Callable[[str, DataType], str] = lambda value, kind: value,
) -> DataFrame:
    """Aggregate the named columns (all by default) in one pass and return one row per column.

    The result contains the ``by`` grouping columns, then ``column_name``, ``row_count`` and the
    measures. Streaming DataFrames are supported. ``prepare`` transforms each value before
    aggregation, so it benefits from codegen, which a sketch aggregate's arguments do not.
    """
    group_exprs = by or {}
    fields = (
        list(table.schema) if names is None else [table.schema[name] for name in names]
    )
    group_keys = {
        f"_group_{index}": expr for index, expr in enumerate(group_exprs.values())
    }
    keyed_df = with_comparable_columns(
        table.withColumns(group_keys) if group_keys else table
    )

    def aggregate_batch(columns: Mapping[str, tuple[str, DataType]]) -> DataFrame:
        input_exprs, agg_exprs = [], defaultdict(list)
        for index, (value, kind) in enumerate(columns.values()):
            input_exprs.append(f"{prepare(value, kind)} AS value_{index}")
            for alias, measure in measures(f"value_{index}", kind).items():
                agg_exprs[alias].append(measure)
        measure_arrays = [
            F.expr(f"array({', '.join(agg_exprs[alias])}) AS {alias}")
            for alias in agg_exprs
        ]
        return (
            keyed_df.selectExpr(*group_keys, *input_exprs)
            .groupBy(*group_keys)
            .agg(F.expr("count(*) AS row_count"), *measure_arrays)
            .select("*", F.posexplode(string_array_literal(columns)))
            .selectExpr(
                *group_keys,
                "col",
                "row_count",
                *(f"{alias}[pos]" for alias in agg_exprs),
            )
            .toDF(*group_exprs, "column_name", "row_count", *agg_exprs)
        )

    if not fields:
        return aggregate_batch({"": ("string(NULL)", StringType())}).limit(0)
    return union_all(
        aggregate_batch(
            {field.name: (quoted(field.name), field.dataType) for field in batch}
        )
        for batch in (
            [fields] if table.isStreaming else batched(fields, COLUMNS_PER_SCAN)
        )
    )


def basic_measures(value: str, kind: DataType) -> dict[str, str]:
    """Return SQL aggregates for null count, min/max (numeric) and empty-string count (text)."""
    return {
        "null_count": f"count(*) - count({value})",
        "min_value": f"double(min({value}))" if is_numeric(kind) else "double(NULL)",
        "max_value": f"double(max({value}))" if is_numeric(kind) else "double(NULL)",
        "empty_string_count": f"count_if({value} = '')" if is_text(kind) else "0L",
    }


def non_null_count(prefix: str = "") -> Column:
    """Return the non-null value count for a profile row."""
    return F.col(f"{prefix}row_count") - F.col(f"{prefix}null_count")


def null_pct() -> Column:
    return percent_column("null_pct", F.col("null_count"), F.col("row_count"))


def empty_string_pct() -> Column:
    """Return empty strings as a percentage of non-null values rather than of all rows."""
    return percent_column(
        "empty_string_pct", F.col("empty_string_count"), non_null_count()
    )


def count_profile(
    table: DataFrame,
    names: Iterable[str] | None = None,
    by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute row counts, null and empty-string counts and rates, and numeric ranges.

    Distinct counts are not included. Statistics the caller does not select are pruned from the plan.
    """
    return aggregate_columns(table, basic_measures, names, by).select(
        "*", null_pct(), empty_string_pct()
    )
