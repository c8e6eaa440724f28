from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbline.functions.exact import percent, iqr_bounds
from plumbline.functions.patterns import violates_pattern, shape
from plumbline.functions.times import (
    truncate_to_hour,
    hours_between,
    parse_iso_timestamp,
)
from plumbline.functions.values import column, to_canonical_string
from tests.building import INF, NAN, day, single_column_df, table


def evaluate_expression(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 10**14)), min_size=50
    )
)
def test_percent_is_exact_and_rounds_half_away_from_zero(pairs):
    pairs += [(201, 20_000), (-201, 20_000), (1, 800), (2**62, 1)]

    def expected(part: int, whole: int) -> Decimal:
        magnitude = int(Fraction(abs(part) * 10_000, whole) + Fraction(1, 2))
        return Decimal(magnitude if part >= 0 else -magnitude) / 100

    df = table("part long, whole long", pairs)
    assert evaluate_expression(df, percent(df.part, df.whole)) == [
        expected(*pair) for pair in pairs
    ]


def test_percent_is_null_for_zero_denominator():
    assert evaluate_expression(
        single_column_df("n long", [0]), percent(F.col("n"), F.col("n"))
    ) == [None]


def test_iqr_bounds_round_half_even_and_require_finite_positive_iqr():
    cases = {
        (20.0, 100.0): (-100.0, 220.0),
        (2.69, 2.70): (2.68, 2.72),
        (0.02, 0.03): (0.0, 0.04),
        (2.0**900, 3 * 2.0**900): (-(2.0**901), 6 * 2.0**900),
        (5.0, 5.0): (None, None),
        (1.0, INF): (None, None),
        (1.0, NAN): (None, None),
        (None, 1.0): (None, None),
    }
    df = table("p25 double, p75 double", cases)
    assert evaluate_expression(df, F.struct(*iqr_bounds(df.p25, df.p75))) == list(
        cases.values()
    )


def test_iso_timestamps_are_parsed_strictly_and_converted_to_utc():
    cases = {
        "2025-03-09T02:30:00Z": day(9, 2, 30),
        "2025-03-08T17:00:00-09:30": day(9, 2, 30),
        "2025-03-09T00:15:00-00:45": day(9, 1),
        "2025-03-01T01:00:00.5+02:00": datetime(2025, 2, 28, 23, 0, 0, 500_000),
        **dict.fromkeys(
            ["2025-02-30T07:00:00Z", "2025-03-01T24:00:00Z", "2025-03-01T07:00:60Z"]
        ),
        **dict.fromkeys(
            ["2025-03-01 07:00:00Z", "2025-03-01T07:00:00", "2025-03-01T07:00:00Z\n"]
        ),
        **dict.fromkeys(
            ["2025-03-01T07:00:00.1234567Z", "2025-03-01T07:00:00+0200", "", None]
        ),
    }
    df = single_column_df("text string", cases)
    assert evaluate_expression(df, parse_iso_timestamp(df.text)) == list(cases.values())


def test_hour_boundaries_ignore_session_time_zone_dst_gap():
    df = table(
        "start timestamp_ntz, stop timestamp_ntz",
        [
            (day(9, 1, 59), day(9, 2, 1)),
            (day(9, 2), day(9, 2, 59)),
            (datetime(1969, 12, 31, 23, 30), datetime(1970, 1, 1, 0, 10)),
        ],
    )
    assert evaluate_expression(df, hours_between(df.start, df.stop)) == [1, 0, 1]
    assert evaluate_expression(df, truncate_to_hour(df.stop)) == [
        day(9, 2),
        day(9, 2),
        datetime(1970, 1, 1),
    ]


def test_canonical_string_formats():
    timestamp = datetime(2025, 3, 1, 8, 15)
    cases = [
        ("decimal(12,2)", Decimal("12.5"), "12.50"),
        ("boolean", True, "true"),
        ("date", timestamp.date(), "2025-03-01"),
        ("timestamp_ntz", timestamp, "2025-03-01 08:15:00"),
        (
            "timestamp_ntz",
            timestamp.replace(microsecond=120_000),
            "2025-03-01 08:15:00.12",
        ),
        ("double", -0.0, "0.0"),
        ("binary", b"\xff\x00", "FF00"),
    ]
    for data_type, value, expected in cases:
        df = single_column_df(f"v {data_type}", [value])
        assert evaluate_expression(
            df, to_canonical_string(column("v"), df.schema["v"].dataType)
        ) == [expected]


def test_pattern_must_match_entire_untrimmed_value():
    cases = {
        "a.b@mail.example": False,
        "a.b@mail.example\n": True,
        " a.b@mail.example": True,
        "ä@mail.example": True,
        "": False,
        None: None,
    }
    df = single_column_df("text string", cases)
    assert evaluate_expression(df, violates_pattern(df.text, "email")) == list(
        cases.values()
    )


def test_shape_collapses_only_ascii_letter_and_digit_runs():
    df = single_column_df("text string", ["AB-12x", " größe 7\n"])
    assert evaluate_expression(df, shape(df.text)) == ["a-9a", " aößa 9\n"]
