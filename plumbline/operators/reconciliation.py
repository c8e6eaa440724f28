"""Detect changes between two snapshots that do not affect row counts, null rates or ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.values import (
    column,
    has_string_equality_semantics,
    is_exact_number,
    string_array_literal,
    to_canonical_string,
)
from plumbline.operators.checks import build_join_keys
from plumbline.operators.frequencies import with_column_metadata, value_frequencies
from plumbline.operators.snapshots import shared_columns
from plumbline.operators.sorted_values import BY_NUMBER, counted_numbers, ranked_values
from plumbline.scratch import stage

_OUTCOMES = ("unchanged", "became_null", "became_filled", "rewritten")


def cell_changes(baseline: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Count the value changes in each shared column for keys present in both snapshots.

    Duplicate rows count once, and values are compared as strings. A key with conflicting rows in
    either snapshot is only counted as ambiguous. Partial aggregation reduces each key to its min
    and max row before the single shuffle, so hot keys cause no skew. Strings increase the shuffle
    size, so a column keeps its native type wherever that gives the same result.
    """
    shared_names = shared_columns(baseline, current)
    names = [name for name in shared_names if name != key]
    native_columns = {
        name
        for name in shared_names
        if has_string_equality_semantics(
            baseline.schema[name].dataType, current.schema[name].dataType
        )
    }

    def to_keyed_structs(df: DataFrame, join_key: Column, side: str) -> DataFrame:
        # Extra columns are only needed to detect conflicting rows for a key. A key that keeps its
        # native type is identical in all of those rows, so it is omitted.
        extra_columns = [
            name
            for name in df.columns
            if name not in names and name not in native_columns
        ]
        values = [
            (
                column(name)
                if name in native_columns
                else to_canonical_string(column(name), df.schema[name].dataType)
            )
            for name in [*names, *extra_columns]
        ]
        row = F.struct(*(value.alias(f"cell_{i}") for i, value in enumerate(values)))
        return df.filter(join_key.isNotNull()).select(
            join_key.alias("key"), row.alias(side)
        )

    def classify_change(position: int) -> Column:
        old_value, new_value = (
            F.min(side)[f"cell_{position}"] for side in ("before", "now")
        )
        outcome = (
            F.when(old_value.eqNullSafe(new_value), 0)
            .when(new_value.isNull(), 1)
            .when(old_value.isNull(), 2)
        )
        return outcome.otherwise(3)

    baseline_key, current_key = build_join_keys(baseline, key, current, key)
    outcomes = F.array(*map(classify_change, range(len(names))))
    in_both = F.min("before").isNotNull() & F.min("now").isNotNull()
    is_unambiguous = (F.min("before") == F.max("before")) & (
        F.min("now") == F.max("now")
    )
    compared = F.col("compared")
    counts_df = (
        to_keyed_structs(baseline, baseline_key, "before")
        .unionByName(
            to_keyed_structs(current, current_key, "now"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(
            in_both.alias("in_both"),
            is_unambiguous.alias("compared"),
            outcomes.alias("outcomes"),
        )
        .filter("in_both")
        .select(compared, F.posexplode("outcomes").alias("position", "outcome"))
        .withColumn("outcome", F.when(compared, F.col("outcome")))
        .groupBy("position")
        .agg(
            F.count_if(compared).alias("compared_ids"),
            F.count_if(~compared).alias("ambiguous_ids"),
            *(
                F.count_if(F.col("outcome") == i).alias(name)
                for i, name in enumerate(_OUTCOMES)
            ),
        )
    )
    return (
        _build_column_names_df(current, names)
        .join(counts_df, "position", "left")
        .drop("position")
        .fillna(0)
    )


def distribution_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance for each shared integer or decimal column.

    ``max_gap`` is the largest difference between the two empirical CDFs, ``at_value`` is the
    smallest value where it occurs, and ``direction`` is the direction of the shift. All three are
    null if either snapshot has no values.

    Each baseline value is weighted by the current count, and each current value by the negated
    baseline count. The cumulative sum of the weights is the CDF difference multiplied by both
    counts, which is an integer.
    """
    names = shared_columns(baseline, current, is_exact_number)
    column_pairs = {
        name: build_join_keys(baseline, name, current, name) for name in names
    }
    snapshots = {
        side: df.select(*(column_pairs[name][i].alias(name) for name in names))
        for i, (side, df) in enumerate(
            {"baseline": baseline, "current": current}.items()
        )
    }
    # Both snapshots have the same columns, so the current column IDs are offset by the column count.
    column_count = max(len(names), 1)
    count = F.col("n_records")
    counts_df = stage(
        counted_numbers(value_frequencies(snapshots))
        .groupBy(
            (F.col("column_id") % column_count).alias("column_id"), *BY_NUMBER, "digits"
        )
        .agg(
            F.sum(F.when(F.col("column_id") < column_count, count).otherwise(0)).alias(
                "before"
            ),
            F.sum(F.when(F.col("column_id") >= column_count, count).otherwise(0)).alias(
                "now"
            ),
        )
    ).rows
    totals_df = counts_df.groupBy("column_id").agg(
        F.sum("before").alias("baseline_count"), F.sum("now").alias("current_count")
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    weight = multiply_as_decimal("before", "current_count") - multiply_as_decimal(
        "now", "baseline_count"
    )
    # Safe to broadcast: one row per column.
    weighted_df = counts_df.join(F.broadcast(totals_df), "column_id").withColumn(
        "n_records", weight
    )
    running_total = F.col("last_rank") + 1
    max_gap_df = (
        ranked_values(
            weighted_df.select("column_id", *BY_NUMBER, "digits", "n_records")
        )
        .groupBy("column_id")
        .agg(
            F.min(
                F.struct(-F.abs(running_total), *BY_NUMBER, running_total.alias("gap"))
            ).alias("widest")
        )
    )
    gap = F.col("widest.gap")
    scale = multiply_as_decimal("baseline_count", "current_count").cast("double")
    direction = F.when(gap > 0, "up").when(gap < 0, "down").otherwise("none")
    drift_df = with_column_metadata(
        totals_df.join(max_gap_df, "column_id"), snapshots
    ).select(
        *("column_name", "baseline_count", "current_count"),
        F.try_divide(F.abs(gap), scale).alias("max_gap"),
        F.when(scale > 0, F.col("widest.number")).alias("at_value"),
        F.when(scale > 0, direction).alias("direction"),
    )
    result_df = (
        _build_column_names_df(current, names)
        .drop("position")
        .join(drift_df, "column_name", "left")
    )
    return result_df.fillna(0, ["baseline_count", "current_count"])


def _build_column_names_df(df: DataFrame, names: list[str]) -> DataFrame:
    names = F.posexplode(string_array_literal(names)).alias("position", "column_name")
    return df.sparkSession.range(1, numPartitions=1).select(names)
