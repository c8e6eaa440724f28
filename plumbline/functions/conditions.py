"""Failure conditions for data-quality checks. Thresholds are strict, and null comparisons pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plumbline.functions.exact import (
    Number,
    exact_literal,
    exact_pct,
    exceeds_percent,
    to_hundredths,
    percent,
)
from plumbline.functions.values import to_canonical_string

# Default thresholds: null-rate growth factor, null rate below which growth is treated as noise,
# row count change, empty-string rate, and the age at which data is stale.
NULL_MULTIPLIER = 3
NULL_FLOOR_PCT = 1
ROW_CHANGE_PCT = 30
EMPTY_PCT = 30
STALE_HOURS = 48


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the built-in checks, which run without a rule."""

    null_multiplier: Number = NULL_MULTIPLIER
    row_change_pct: Number = ROW_CHANGE_PCT
    empty_pct: Number = EMPTY_PCT
    stale_hours: int = STALE_HOURS


DEFAULT_THRESHOLDS = Thresholds()


def is_null_spike(
    current_pct: Column, baseline_pct: Column, multiplier: Number
) -> Column:
    """Check whether the null rate exceeds the noise floor and a multiple of a positive baseline."""
    current = to_hundredths(current_pct)
    baseline = to_hundredths(baseline_pct)
    exceeds_threshold = current > baseline * exact_literal(multiplier)
    return (baseline > 0) & (current > 100 * NULL_FLOOR_PCT) & exceeds_threshold


def null_growth_ratio(current_pct: Column, baseline_pct: Column) -> Column:
    """Return the ratio of the current to the baseline null rate, rounded half up to 1 decimal."""
    return F.round(F.try_divide(exact_pct(current_pct), exact_pct(baseline_pct)), 1)


def is_row_count_anomaly(
    current: Column, baseline: Column, threshold_pct: Number
) -> Column:
    return exceeds_percent(F.abs(current - baseline), baseline, threshold_pct)


def row_count_change_pct(current: Column, baseline: Column) -> Column:
    """Return the signed percentage change in row count, rounded to 1 decimal."""
    return percent(current - baseline, baseline, places=1)


def is_rate_above(count: Column, total: Column, threshold_pct: Number) -> Column:
    """Check whether the rate, rounded to 2 decimals as in reports, exceeds the threshold."""
    return percent(count, total) > exact_literal(threshold_pct)


def is_below(value: Column, bound: Number) -> Column:
    return value < exact_literal(bound)


def is_out_of_bounds(value: Column, lower: Number, upper: Number) -> Column:
    """Check whether the value is outside the bounds. NaN compares greater than any number."""
    return is_below(value, lower) | (value > exact_literal(upper))


def is_unaccepted_value(
    value: Column, kind: DataType, accepted: Sequence[str | None]
) -> Column:
    """Check whether the value is non-null and its canonical string is not in ``accepted``.

    Nulls in ``accepted`` are ignored.
    """
    non_null_accepted = [text for text in accepted if text is not None]
    return value.isNotNull() & ~to_canonical_string(value, kind).isin(non_null_accepted)
