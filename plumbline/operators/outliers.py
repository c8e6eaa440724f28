"""Outlier bounds taken from the data itself."""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from plumbline.frames import Tables, columns_of_type, local_frame, session_of, union_all
from plumbline.functions.exact import FENCE_WIDTH
from plumbline.functions.values import is_exact_number, is_numeric, quoted
from plumbline.operators.frequencies import name_columns, value_frequencies
from plumbline.operators.percentiles import find_percentiles, interpolate
from plumbline.operators.sorted_values import counted_numbers, ranked_values
from plumbline.operators.tallies import tally
from plumbline.schemas import COLUMN_KEY
from plumbline.scratch import stage

_BOUNDS = (
    "table_name string, column_name string, value_count bigint, "
    "p25 double, p75 double, lower_bound double, upper_bound double"
)
_STABLE_BOUNDS = (
    "column_id int, rounds int, lower_bound double, upper_bound double, "
    "kept_count bigint, removed_count bigint"
)


def outlier_scan(tables: Tables) -> DataFrame:
    """Quartile bounds of every numeric column with a spread, and the values beyond them.

    Integers and decimals of any length are ranked and compared exactly, and shown as doubles.
    """
    rows, fences = [], defaultdict(dict)
    for (table_name, name), found in find_percentiles(tables).items():
        p25, p75 = found.at.get(25), found.at.get(75)
        if isinstance(p25, Fraction) and isinstance(p75, Fraction) and p25 < p75:
            margin = (p75 - p25) * Fraction(FENCE_WIDTH)
            fences[table_name][name] = bounds = round(p25 - margin, 2), round(
                p75 + margin, 2
            )
            rows.append(
                (
                    table_name,
                    name,
                    found.value_count,
                    *map(_double, (p25, p75, *bounds)),
                )
            )
    counts = union_all(
        _count_beyond(name, table, fences[name]) for name, table in tables.items()
    )
    return local_frame(session_of(tables), rows, _BOUNDS).join(counts, COLUMN_KEY)


def _double(number: Fraction) -> float:
    return (
        float(number)
        if abs(number) <= sys.float_info.max
        else math.inf * (number / abs(number))
    )


def _count_beyond(
    name: str, table: DataFrame, fences: dict[str, tuple[Fraction, Fraction]]
) -> DataFrame:
    limits = {quoted(column_name): bounds for column_name, bounds in fences.items()}

    def side(value: str, kind: DataType) -> str:
        lower, upper = limits.get(value, (0, 0))
        lower = _literal(lower, kind, math.ceil)
        upper = _literal(upper, kind, math.floor)
        return f"CASE WHEN {value} < {lower} THEN -1 WHEN {value} > {upper} THEN 1 END"

    def measures(value: str, _: DataType) -> dict[str, str]:
        return {
            "below_count": f"count_if({value} < 0)",
            "above_count": f"count_if({value} > 0)",
        }

    counts = tally(table, measures, fences, prepare=side)
    return counts.withColumn("table_name", F.lit(name)).drop("row_count")


def _literal(bound: Fraction, kind: DataType, inward: Callable[[Fraction], int]) -> str:
    """A bound as SQL, moved to the last value inside it that an integer or decimal can have."""
    if is_exact_number(kind):
        scale = getattr(kind, "scale", 0)
        if abs(units := inward(bound * 10**scale)) < 10**38:
            return f"{units}e-{scale}BD" if scale else str(units)
    return f"double('{_double(bound)}')"


@dataclass
class _Remainder:
    """The values of a column that are still in. They always are a range of its ranks."""

    column_id: int
    kind: DataType
    total: int
    first: int
    last: int
    passes: int = 0
    bounds: tuple[Fraction, Fraction] | None = None

    def around_quartiles(self) -> str:
        """A filter for the at most four values from which the quartiles are interpolated."""
        return " OR ".join(
            self._ranks(math.floor(p), math.ceil(p)) for p in self._positions()
        )

    def set_bounds(self, neighbours: list[Row]) -> None:
        def value_at(rank: int) -> Row:
            return next(
                row for row in neighbours if row.first_rank <= rank <= row.last_rank
            )

        def quartile(at: Fraction) -> Fraction:
            return interpolate(value_at(math.floor(at)), value_at(math.ceil(at)), at)

        self.passes += 1
        self.bounds = None
        if all(math.isfinite(row.number) for row in neighbours):
            p25, p75 = map(quartile, self._positions())
            if margin := (p75 - p25) * Fraction(FENCE_WIDTH):
                self.bounds = p25 - margin, p75 + margin

    def innermost_outliers(self) -> str:
        """A filter for each slice's last value below the bounds and first value above them.

        The doubles narrow the search and let the scan skip files. The exact values decide.
        """
        low, high = (f"double('{_double(bound)}')" for bound in self.bounds)
        lower = _literal(self.bounds[0], self.kind, math.ceil)
        upper = _literal(self.bounds[1], self.kind, math.floor)
        own = self._exact("number", "digits")
        next_is_in = (
            f"next >= {low} AND {self._exact('next', 'next_digits')} >= {lower}"
        )
        last_is_in = f"previous <= {high} AND {self._exact('previous', 'previous_digits')} <= {upper}"
        below = (
            f"number <= {low} AND {own} < {lower} AND ({next_is_in} OR next IS NULL)"
        )
        above = f"number >= {high} AND {own} > {upper} AND ({last_is_in} OR previous IS NULL)"
        return f"{self._ranks(self.first, self.last)} AND ({below} OR {above})"

    def drop(self, outliers: list[Row]) -> None:
        middle = Fraction(self.first + self.last, 2)
        for row in outliers:
            if row.last_rank < middle:
                self.first = max(self.first, row.last_rank + 1)
            else:
                self.last = min(self.last, row.first_rank - 1)

    def _exact(self, number: str, digits: str) -> str:
        """A ranked number in the column's own type, as SQL."""
        if not is_exact_number(self.kind):
            return number
        kind = self.kind.simpleString()
        return f"coalesce(try_cast({digits} AS {kind}), try_cast({number} AS {kind}))"

    def _positions(self) -> list[Fraction]:
        return [
            self.first + Fraction(quarter, 4) * (self.last - self.first)
            for quarter in (1, 3)
        ]

    def _ranks(self, first: int, last: int) -> str:
        return f"column_id = {self.column_id} AND last_rank >= {first} AND first_rank <= {last}"


def stable_outlier_bounds(table: DataFrame) -> DataFrame:
    """Per numeric column, drop the values outside the quartile bounds until none is left.

    Bad values so stop widening the bounds that should catch them. The values are sorted and ranked
    once. A pass is then two lookups without a shuffle, whose filters skip most of the sorted files.
    Integers and decimals are compared with the bounds exactly, which are then shown as doubles.
    """
    numeric = columns_of_type({"": table}, is_numeric)
    ranked = stage(ranked_values(counted_numbers(value_frequencies(numeric)))).rows

    def find(filters: Iterable[str]) -> dict[int, list[Row]]:
        found = defaultdict(list)
        for row in ranked.filter(" OR ".join(["false", *filters])).collect():
            found[row.column_id].append(row)
        return found

    columns = {}
    smallest = ranked.filter("first_rank = 0").withColumn("key", F.col("column_id"))
    for row in name_columns(smallest, numeric).collect():
        kind = table.schema[row.column_name].dataType
        total = row.value_count
        columns[row.key] = _Remainder(row.key, kind, total, first=0, last=total - 1)

    shrinking = columns
    while shrinking:
        for key, rows in find(c.around_quartiles() for c in shrinking.values()).items():
            columns[key].set_bounds(rows)
        outliers = find(c.innermost_outliers() for c in shrinking.values() if c.bounds)
        for key, rows in outliers.items():
            columns[key].drop(rows)
        shrinking = {key: columns[key] for key in outliers}

    results = []
    for key, column in columns.items():
        kept = column.last - column.first + 1
        bounds = map(_double, column.bounds) if column.bounds else (None, None)
        results.append((key, column.passes, *bounds, kept, column.total - kept))
    bounds = name_columns(
        local_frame(table.sparkSession, results, _STABLE_BOUNDS), numeric
    )
    return bounds.drop("table_name", "data_type", "is_nullable")
