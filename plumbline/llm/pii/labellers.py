"""Labelling functions: weak supervision rules that vote on a candidate PII span.

A candidate is a struct holding the matched ``value`` and the context ``before`` and ``after`` it.
A vote is +1 for PII, -1 for non-PII, and 0 to abstain.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumbline.llm.common.expressions import let

Test = Callable[[Column], Column]
Labeller = Callable[[Column], Column]


def make_labeller(
    predicate: Test, passed: int = 1, failed: int = 0, on: str = "value"
) -> Labeller:
    return lambda candidate: F.when(predicate(candidate[on]), passed).otherwise(failed)


def matches_pattern(pattern: str) -> Test:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def one_of(entries: Sequence[str]) -> str:
    """Build a non-capturing regex group that matches any of the literal entries."""
    return f"(?:{'|'.join(map(re.escape, entries))})"


def preceded_by(keywords: str, says: int = 1) -> Labeller:
    """Build a labeller that votes ``says`` if a keyword precedes the candidate.

    At most two words may separate the keyword from the candidate.
    """
    pattern = (
        rf"(?i)(?<![a-z]){one_of(keywords.split())}(?![a-z])(?:\W++\w++){{0,2}}\W*+\z"
    )
    return make_labeller(lambda before: before.rlike(pattern), says, on="before")


def stands_alone(candidate: Column) -> Column:
    """Vote against a candidate that is only part of a longer word, number or path."""
    extends_left = candidate["before"].rlike(r"(?:[\w/]|\d[.,-])\z")
    extends_right = candidate["after"].rlike(r"\A(?:\w|[.,-]\d)")
    return F.when(extends_left | extends_right, -1).otherwise(0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def passes_luhn(min_digits: int, max_digits: int) -> Test:
    """Build a predicate that validates a value's digit count and Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(
            F.length(digits).between(min_digits, max_digits), checksum % 10 == 0
        ).otherwise(False)

    return lambda value: let(_extract_digits(value), is_valid)


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters to the end and test mod 97 == 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.translate(
        F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4)), " ", ""
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
