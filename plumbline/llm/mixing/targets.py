"""Compute each source's target token count. All functions operate on one row per source."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.values import array_literal, string_array_literal

Weights = Mapping[str | None, float] | Sequence[float]


def with_targets(
    sources_df: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate ``volume`` times the total tokens by weight, capping sources at ``max_epochs``.

    Excess tokens are redistributed by water-filling: each source gets the lesser of its cap and
    its weight times a common level. With sources sorted in saturation order, that level is the
    maximum of the candidate levels obtained by capping all preceding sources.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    running_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_tokens = F.sum("source_size").over(global_window) * volume - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(running_window) - weight
    )
    level = F.when(
        weight > 0, F.try_divide(remaining_tokens, remaining_weight)
    ).otherwise(0)
    return (
        sources_df.withColumn("weight", _source_weight(weights))
        .withColumn("level", level)
        .withColumn(
            "target",
            F.least(cap.cast("double"), weight * F.max("level").over(global_window)),
        )
        .drop("level")
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        named_weights = {
            name: value for name, value in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            string_array_literal(named_weights),
            array_literal([*named_weights.values()], "array<double>"),
        )
        weight = F.when(F.isnull("source"), weights.get(None, 0)).otherwise(
            weight_map[F.col("source")]
        )
        return F.coalesce(weight, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return array_literal(values, "array<double>")[source_index % len(values)]
