"""Data quality checks that run directly on table rows."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from plumbline.frames import explode_non_null_structs, get_column_names_by_type
from plumbline.functions.conditions import (
    EMPTY_PCT,
    NULL_MULTIPLIER,
    STALE_HOURS,
    is_below,
    is_out_of_bounds,
    is_rate_above,
    is_unaccepted_value,
)
from plumbline.functions.exact import Number, as_decimal, exact_literal, percent
from plumbline.functions.patterns import (
    KNOWN_PATTERNS,
    violates_pattern,
    anchor_pattern,
)
from plumbline.functions.times import hours_between, timestamp_literal
from plumbline.functions.values import (
    column,
    to_comparable,
    is_temporal,
    is_text,
    normalize_join_key,
    make_struct,
)
from plumbline.operators.tallies import count_profile, non_null_count, aggregate_columns


def check_not_null(table: DataFrame, name: str) -> DataFrame:
    """Return the rows where the column is null."""
    return table.filter(column(name).isNull())


def check_unique(table: DataFrame, name: str) -> DataFrame:
    """Return duplicate non-null values with their counts."""
    value = to_comparable(column(name), table.schema[name].dataType)
    return (
        table.filter(column(name).isNotNull())
        .groupBy(value.alias("unique_field"))
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_outliers(
    table: DataFrame, name: str, lower: Number, upper: Number
) -> DataFrame:
    """Return a row per value strictly outside the bounds. The filter is pushed down to the scan."""
    value = column(name)
    violation_type = F.when(is_below(value, lower), "below_lower_bound").otherwise(
        "above_upper_bound"
    )
    outliers_df = table.filter(is_out_of_bounds(value, lower, upper))
    return outliers_df.select(
        value.alias("outlier_value"), violation_type.alias("violation_type")
    )


def check_accepted_values(
    table: DataFrame, name: str, accepted: Sequence[str]
) -> DataFrame:
    """Return non-null values whose string form is not in ``accepted``, with their counts."""
    return _count_failing_values(
        table,
        name,
        is_unaccepted_value(column(name), table.schema[name].dataType, accepted),
    )


def check_pattern(table: DataFrame, name: str, pattern: str) -> DataFrame:
    """Return non-empty values that don't match ``email``, ``uuid``, ``url`` or a custom regex."""
    return _count_failing_values(table, name, violates_pattern(column(name), pattern))


def _count_failing_values(table: DataFrame, name: str, is_invalid: Column) -> DataFrame:
    grouped = table.filter(is_invalid).groupBy(column(name).alias("value_field"))
    return grouped.agg(F.count("*").alias("n_records"))


def build_join_keys(
    table: DataFrame, name: str, target: DataFrame, target_name: str
) -> tuple[Column, Column]:
    """Return a foreign key and its referenced column as join keys of a common type."""
    source_type = table.schema[name].dataType
    target_type = target.schema[target_name].dataType
    key = normalize_join_key(column(name), source_type, target_type)
    return key, normalize_join_key(column(target_name), target_type, source_type)


def check_orphans(
    table: DataFrame, name: str, target: DataFrame, target_name: str
) -> DataFrame:
    """Return non-null keys missing from the target column, with their row counts.

    Both sides are reduced to distinct keys before the join, so hot keys do not cause skew.
    """
    key, target_key = build_join_keys(table, name, target, target_name)
    key_counts_df = (
        table.filter(key.isNotNull())
        .groupBy(key.alias("orphaned_value"))
        .agg(F.count("*").alias("orphaned_count"))
    )
    target_keys_df = target.filter(target_key.isNotNull()).select(
        target_key.alias("orphaned_value")
    )
    return key_counts_df.join(target_keys_df.distinct(), "orphaned_value", "left_anti")


def check_null_drift(
    table: DataFrame,
    baseline_pcts: Mapping[str, Number],
    multiplier: Number = NULL_MULTIPLIER,
) -> DataFrame:
    """Return columns whose null rate exceeds ``multiplier`` times their baseline rate.

    Unlike the profile comparison, this check has no noise floor and does not skip a baseline of 0.
    """
    candidates = []
    for name, baseline in baseline_pcts.items():
        threshold = as_decimal(baseline) * as_decimal(multiplier)
        exceeds_threshold = is_rate_above(
            F.col("null_count"), F.col("total_rows"), threshold
        )
        details = make_struct(
            baseline_pct=F.lit(float(baseline)), threshold_pct=F.lit(float(threshold))
        )
        candidates.append(
            F.when((F.col("column_name") == name) & exceeds_threshold, details)
        )
    profile_df = count_profile(table, baseline_pcts).withColumnRenamed(
        "row_count", "total_rows"
    )
    return explode_non_null_structs(
        profile_df, ["column_name", "total_rows", "null_count", "null_pct"], candidates
    )


def check_empty_strings(
    table: DataFrame, names: Iterable[str] | None = None, max_pct: Number = EMPTY_PCT
) -> DataFrame:
    """Return columns where more than ``max_pct`` percent of non-null values are empty strings.

    Checks all string columns by default.
    """
    return (
        count_profile(
            table, get_column_names_by_type(table, is_text) if names is None else names
        )
        .filter(is_rate_above(F.col("empty_string_count"), non_null_count(), max_pct))
        .select(
            "column_name",
            non_null_count().alias("non_null_count"),
            F.col("empty_string_count").alias("empty_count"),
            F.col("empty_string_pct").alias("empty_pct"),
        )
    )


def detect_patterns(table: DataFrame, min_match_pct: Number = 90) -> DataFrame:
    """Return string columns that are mostly emails, UUIDs or URLs, with violation counts.

    Nulls and empty strings are ignored.
    """

    def build_aggregations(col_sql: str, _: DataType) -> dict[str, str]:
        match_counts = {
            p: f"count_if({col_sql} RLIKE r'{anchor_pattern(p)}')"
            for p in KNOWN_PATTERNS
        }
        return {"tested_count": f"count_if({col_sql} <> '')", **match_counts}

    def build_match_stats(pattern: str) -> Column:
        tested_count = F.col("tested_count")
        match_count = F.col(pattern)
        stats = make_struct(
            pattern=F.lit(pattern),
            tested_count=tested_count,
            match_count=match_count,
            violation_count=tested_count - match_count,
            match_pct=percent(match_count, tested_count).cast("double"),
        )
        return F.when(
            percent(match_count, tested_count) >= exact_literal(min_match_pct), stats
        )

    counts_df = aggregate_columns(
        table, build_aggregations, get_column_names_by_type(table, is_text)
    )
    return explode_non_null_structs(
        counts_df,
        ["column_name"],
        [build_match_stats(pattern) for pattern in KNOWN_PATTERNS],
    )


def data_freshness(
    table: DataFrame, as_of: datetime, max_hours: int = STALE_HOURS
) -> DataFrame:
    """Return date and timestamp columns whose latest value is more than ``max_hours`` old.

    All comparisons use UTC, and dates are treated as midnight.
    """

    def build_aggregations(col_sql: str, data_type: DataType) -> dict[str, str]:
        if isinstance(data_type, TimestampType):
            micros = f"unix_micros(max({col_sql}))"
            epoch = "TIMESTAMP_NTZ '1970-01-01'"
            return {"newest_value": f"timestampadd(MICROSECOND, {micros}, {epoch})"}
        return {"newest_value": f"cast(max({col_sql}) AS timestamp_ntz)"}

    return (
        aggregate_columns(
            table, build_aggregations, get_column_names_by_type(table, is_temporal)
        )
        .select("column_name", "newest_value")
        .withColumn(
            "hours_since",
            hours_between(F.col("newest_value"), timestamp_literal(as_of)),
        )
        .filter(F.col("hours_since") > max_hours)
    )
