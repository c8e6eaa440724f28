"""Column profiles: exact counts and ranges, one row per column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.frames import Tables
from plumbline.functions.exact import percent_column
from plumbline.operators.frequencies import with_column_metadata, value_frequencies
from plumbline.operators.scans import sample_rows
from plumbline.operators.tallies import non_null_count, null_pct
from plumbline.schemas import COLUMN_KEY, COLUMN_STATISTICS

TOP_VALUES = 20

STATISTICS = COLUMN_STATISTICS.names[3:]


def _summarize(frequencies_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    aggregates = [
        "sum(n_records) AS row_count",
        "sum(if(is_null, n_records, 0)) AS null_count",
        "count_if(NOT is_null) AS distinct_count",
        "min(number) AS min_value",
        "max(number) AS max_value",
        "sum(if(is_empty, n_records, 0)) AS empty_string_count",
    ]
    return (
        frequencies_df.groupBy(*group_keys)
        .agg(*map(F.expr, aggregates))
        .select("*", null_pct())
    )


def compute_column_statistics(tables: Tables, frequencies_df: DataFrame) -> DataFrame:
    """Compute statistics for each ``column_id``. Columns of empty tables get zero counts."""
    column_count = sum(len(table.columns) for table in tables.values())
    column_ids_df = frequencies_df.sparkSession.range(column_count, numPartitions=1)
    zero_counts_df = column_ids_df.selectExpr("int(id) AS column_id", "0L AS n_records")
    return _summarize(
        frequencies_df.unionByName(zero_counts_df, allowMissingColumns=True),
        ["column_id"],
    )


def profile_tables(tables: Tables) -> DataFrame:
    """Return each column's type, numeric range, and row, null, distinct and empty-string counts.

    Strings are compared exactly, NaN is a single value greater than any number, and nested values
    are compared as a whole. The keys of ``tables`` become ``table_name``; use qualified names to
    distinguish tables in different schemas.
    """
    statistics_df = compute_column_statistics(tables, value_frequencies(tables))
    return with_column_metadata(statistics_df, tables).select(COLUMN_STATISTICS.names)


def profile_segments(table: DataFrame, by: Mapping[str, Column]) -> DataFrame:
    """Compute column statistics for each group of rows, such as each load day."""
    statistics_df = _summarize(value_frequencies({"": table}, by), [*by, "column_id"])
    return with_column_metadata(statistics_df, {"": table}).select(
        *by, "column_name", *STATISTICS
    )


def with_uniqueness(profile_df: DataFrame) -> DataFrame:
    """Add ``distinct_pct`` (relative to all rows) and ``is_unique`` to a profile.

    A column is unique if it has non-null values and none of them is duplicated.
    """
    distinct_count = F.col("distinct_count")
    return profile_df.select(
        "*",
        percent_column("distinct_pct", distinct_count, F.col("row_count")),
        ((distinct_count > 0) & (distinct_count == non_null_count())).alias(
            "is_unique"
        ),
    )


def top_values(tables: Tables, k: int = TOP_VALUES) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values, breaking ties by string value."""
    top_values_df = with_column_metadata(
        top_values_by_column_id(value_frequencies(tables), k), tables
    )
    return top_values_df.select(*COLUMN_KEY, "value_rank", "value", "value_count")


def top_values_by_column_id(
    frequencies_df: DataFrame, k: int = TOP_VALUES
) -> DataFrame:
    """Return the ``k`` most frequent non-null values for each ``column_id``.

    Spark applies the limit before the shuffle, so a column's task gets ``k`` rows per partition.
    Nulls are ranked last and dropped afterwards: an earlier filter would be pushed down below the
    frequency aggregation and prevent other statistics from reusing its shuffle.
    """
    frequency_window = Window.partitionBy("column_id").orderBy(
        "is_null", F.desc("n_records"), "value"
    )
    return (
        frequencies_df.withColumn("value_rank", F.row_number().over(frequency_window))
        .filter(f"value_rank <= {k} AND NOT is_null")
        .selectExpr("column_id", "value_rank", "value", "n_records AS value_count")
    )


def profile_sample(table: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Profile a random sample of the table.

    ``row_count`` is exact. The other statistics describe the ``sampled_rows`` and are not scaled.
    """
    return profile_tables({"": sample_rows(table, fraction, seed)}).select(
        "column_name",
        "data_type",
        F.lit(table.count()).cast("long").alias("row_count"),
        F.col("row_count").alias("sampled_rows"),
        *STATISTICS[1:],
    )
