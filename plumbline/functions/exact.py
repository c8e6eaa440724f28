"""Decimal arithmetic for rates and bounds.

Metrics often fall exactly on a threshold, where floating-point error can flip a check's result: as
doubles, 3 * 0.7 is less than 2.1. All inputs to a comparison are therefore computed as decimals and
cast to double only for output.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

Number = int | float | Decimal

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = Decimal("1.5")

_COUNT_TYPE = "decimal(19,0)"
_MEASURE_TYPE = "decimal(31,12)"
_LITERAL_DIGITS = 20


def as_decimal(number: Number | str) -> Decimal:
    """Convert a number to Decimal via its string form, so that 0.7 is exactly seven tenths."""
    return Decimal(str(number))


def as_fraction(number: Number | str) -> Fraction:
    return Fraction(as_decimal(number))


def exact_literal(number: Number) -> Column:
    """Return a decimal literal, or a double if the number is non-finite or has too many digits."""
    decimal_value = as_decimal(number)
    if decimal_value.is_finite():
        fixed = Decimal(format(decimal_value.normalize(), "f"))
        if (
            max(len(fixed.as_tuple().digits), -fixed.as_tuple().exponent)
            <= _LITERAL_DIGITS
        ):
            return F.lit(fixed)
    return F.lit(float(number))


def _to_exact_decimal(number: Column) -> Column:
    """Cast a double to its printed decimal value at scale 12; null on overflow or if non-finite."""
    return number.try_cast(_MEASURE_TYPE)


def exact_pct(stored: Column) -> Column:
    """Cast a stored percentage to an exact decimal with scale 2."""
    return stored.try_cast("decimal(9,2)")


def to_hundredths(stored: Column) -> Column:
    """Convert a stored percentage to integer hundredths, much cheaper to compare than decimals."""
    return F.rint(stored * 100).try_cast("long")


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def percent(count: Column, total: Column, places: int = 2) -> Column:
    """Return 100 * count / total, rounded half away from zero, or null if total is 0."""
    ratio = F.round(
        F.try_divide(count.cast(_COUNT_TYPE), total.cast(_COUNT_TYPE)), places + 2
    )
    return (ratio * 100).cast(DecimalType(22 + places, places))


def percent_column(name: str, count: Column, total: Column, places: int = 2) -> Column:
    """Return ``percent`` as a double column aliased to ``name``."""
    return percent(count, total, places).cast("double").alias(name)


def exceeds_percent(count: Column, total: Column, threshold: Number) -> Column:
    """Check whether count exceeds ``threshold`` percent of a positive total, without rounding."""
    return (total > 0) & (
        count.cast(_COUNT_TYPE) * 100
        > total.cast(_COUNT_TYPE) * exact_literal(threshold)
    )


def iqr_bounds(p25: Column, p75: Column) -> tuple[Column, Column]:
    """Return the lower and upper IQR outlier bounds, rounded half even to 2 decimals.

    Both are null unless the quartiles are finite and the IQR is positive.
    """

    def compute_bound(quartile: Column, opposite: Column) -> Column:
        start = _to_exact_decimal(quartile)
        decimal_bound = F.bround(
            start + (start - _to_exact_decimal(opposite)) * F.lit(IQR_MULTIPLIER), 2
        )
        double_bound = quartile + (quartile - opposite) * float(IQR_MULTIPLIER)
        return F.when(
            has_valid_iqr, F.coalesce(decimal_bound.cast("double"), double_bound)
        )

    has_valid_iqr = is_finite(p25) & is_finite(p75) & (p75 > p25)
    return compute_bound(p25, p75), compute_bound(p75, p25)
