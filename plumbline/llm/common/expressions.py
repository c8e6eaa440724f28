"""Array helpers that Spark does not provide, composed from built-in expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so prefix sums are computed in chunks of this size.
_PREFIX_SUM_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def last_element(items: Column) -> Column:
    return F.try_element_at(items, F.lit(-1))


def prefix_sums(
    numbers: Column,
    combine: Callable[[Column, Column], Column] = lambda acc, x: acc + x,
) -> Column:
    """Return the exclusive prefix sums, starting at 0, followed by the overall total."""
    zero = F.lit(0).cast("bigint")

    def accumulate(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(last_element(acc), x)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_PREFIX_SUM_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _PREFIX_SUM_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, zero, combine)
        )
        return let(
            accumulate(chunk_totals, zero),
            lambda offsets: F.transform(
                chunks,
                lambda chunk, i: F.slice(
                    accumulate(chunk, offsets[i]), 1, _PREFIX_SUM_CHUNK_SIZE
                ),
            ),
        )

    return F.flatten(let(let(numbers, split_into_chunks), scan_chunks))
