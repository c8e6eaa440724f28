import random
from datetime import UTC, date
from decimal import Decimal
from fractions import Fraction
from statistics import quantiles

import pytest

from plumbline.operators import checks
from plumbline.operators.outliers import outlier_scan, stable_outlier_bounds
from plumbline.queries import checks as shop_checks
from plumbline.queries.shop import ORDER_MEASURES, ORDERS, read
from tests.building import INF, NAN, day, single_column_df, table
from tests.comparing import assert_rows


def test_bounds_are_inclusive_and_nan_exceeds_upper_bound():
    df = single_column_df("x double", [0.0, -0.0, 10.0, -0.1, -0.1, NAN, None])
    assert_rows(
        checks.check_outliers(df, "x", 0, 10),
        [
            (-0.1, "below_lower_bound"),
            (-0.1, "below_lower_bound"),
            (NAN, "above_upper_bound"),
        ],
    )


def test_bounds_compare_exactly_with_decimals_and_large_integers():
    df = table("cents decimal(12,2), id long", [(Decimal("0.30"), 2**53 + 1)])
    assert checks.check_outliers(df, "cents", 0.3, 0.3).isEmpty()
    assert checks.check_outliers(df, "cents", -INF, 1e300).isEmpty()
    assert checks.check_outliers(df, "id", 0, float(2**53)).count() == 1


def test_unique_and_orphan_checks_ignore_nulls():
    df = single_column_df("`a.b` long", [1, 2, 2, None, None])
    target_df = single_column_df("id int", [1, 1, None])
    assert_rows(checks.check_unique(df, "a.b"), [(2, 2)])
    assert_rows(checks.check_not_null(df, "a.b"), [(None,), (None,)])
    assert_rows(checks.check_orphans(df, "a.b", target_df, "id"), [(2, 2)])
    assert_rows(
        checks.check_orphans(df, "a.b", target_df.limit(0), "id"), [(1, 1), (2, 2)]
    )


def test_join_keys_of_incompatible_types_are_compared_as_strings():
    df = single_column_df("code string", ["1", "01", "n/a"])
    target_df = single_column_df("id int", [1])
    assert_rows(
        checks.check_orphans(df, "code", target_df, "id"), [("01", 1), ("n/a", 1)]
    )


def test_accepted_values_compare_exactly():
    df = single_column_df("source string", ["web", "Web", "web ", "", "", None])
    violations_df = checks.check_accepted_values(df, "source", ["web", None])
    assert_rows(violations_df, [("Web", 1), ("web ", 1), ("", 2)])


def test_fixed_baseline_null_drift_has_no_floor_and_checks_zero_baseline():
    df = table("a int, b int", [(None, None)] + [(None, 1)] * 20 + [(1, 1)] * 979)
    assert_rows(
        checks.check_null_drift(df, {"a": 0.7, "b": 0}), [("b", 1000, 1, 0.1, 0.0, 0.0)]
    )
    assert checks.check_null_drift(df.limit(0), {"b": 0}).isEmpty()


def test_empty_string_rate_is_relative_to_non_null_values():
    df = table(
        "a string, b string, c string", [("", " ", None)] + [(None, "\n", None)] * 9
    )
    assert_rows(checks.check_empty_strings(df), [("a", 1, 1, 100.0)])


def test_pattern_detection_requires_ninety_percent_match_rate():
    urls = ["https://shop.example/a"] * 9
    df = table("a string, b string", zip([*urls, "x", "", None], [*urls, "x", "y", ""]))
    assert_rows(checks.detect_patterns(df), [("a", "url", 10, 9, 1, 90.0)])
    assert_rows(checks.check_pattern(df, "b", "url"), [("x", 1), ("y", 1)])


def test_freshness_handles_date_timestamp_and_timestamp_ntz():
    df = table(
        "d date, zoned timestamp, future timestamp_ntz, none date",
        [(date(2025, 3, 9), day(9, 2, 30).replace(tzinfo=UTC), day(30), None)],
    )
    stale_df = checks.data_freshness(df, as_of=day(12))
    assert_rows(stale_df, [("d", day(9), 72), ("zoned", day(9, 2, 30), 70)])


def test_checks_pass_without_applicable_columns():
    df = single_column_df("flag boolean", [True])
    assert (
        checks.detect_patterns(df).isEmpty()
        and checks.check_empty_strings(df).isEmpty()
    )
    assert checks.data_freshness(df, day(1)).isEmpty()
    assert outlier_scan({"t": df}).isEmpty() and stable_outlier_bounds(df).isEmpty()


def test_outlier_scan_skips_columns_with_zero_iqr():
    df = table("n int, flat int", [(n, 1) for n in (-50, 1, 2, 3, 6, None)])
    assert_rows(outlier_scan({"t": df}), [("t", "n", 5, 1.0, 3.0, -2.0, 6.0, 1, 0)])


@pytest.mark.parametrize(
    ("kind", "start"), [("long", 2**60), ("decimal(38,0)", -(10**30))]
)
def test_outlier_scan_is_exact_beyond_double_precision(kind, start):
    offsets = [-53, -52, *range(99), 150, 151, 152]
    ids_df = single_column_df("id string", [str(start + offset) for offset in offsets])
    result_df = outlier_scan({"t": ids_df.selectExpr(f"cast(id AS {kind}) AS id")})
    # Relative to `start`, the quartiles are 23.75 and 75.25, so the bounds are -53.5 and 152.5.
    assert_rows(
        result_df.select("value_count", "below_count", "above_count"), [(104, 0, 0)]
    )
    ids_df = single_column_df(
        "id string", [str(start + offset) for offset in [-54, *offsets[1:-1], 153]]
    )
    result_df = outlier_scan({"t": ids_df.selectExpr(f"cast(id AS {kind}) AS id")})
    assert_rows(
        result_df.select("value_count", "below_count", "above_count"), [(104, 1, 1)]
    )


def _brute_force_tighten(df) -> list[tuple]:
    results = []
    for name, column in zip(df.columns, zip(*df.collect()), strict=True):
        inliers = all_values = [
            Fraction(value) for value in column if value is not None
        ]
        iterations, previous_inliers = 0, None
        while all_values and inliers != previous_inliers:
            p25, _, p75 = (
                quantiles(inliers, method="inclusive")
                if len(inliers) > 1
                else inliers * 3
            )
            margin = (p75 - p25) * Fraction(3, 2)
            iterations = iterations + 1
            previous_inliers = inliers
            inliers = [
                v for v in inliers if not margin or p25 - margin <= v <= p75 + margin
            ]
        if all_values:
            bounds = (
                (float(p25 - margin), float(p75 + margin)) if margin else (None, None)
            )
            results.append(
                (
                    name,
                    iterations,
                    *bounds,
                    len(inliers),
                    len(all_values) - len(inliers),
                )
            )
    return results


def test_stable_bounds_match_brute_force(any_size):
    rng = random.Random(2)
    amounts = [
        rng.choice([-1, 1, 1]) * int(rng.paretovariate(1) * 50) for _ in range(400)
    ]
    df = table(
        "`it's` decimal(12,2), few int, flat int, none int",
        [
            (Decimal(n) / 100, int(rng.expovariate(0.7)), int(n > 999), None)
            for n in amounts
        ],
    )
    assert_rows(stable_outlier_bounds(df), _brute_force_tighten(df), tolerance=0)


def test_stable_bounds_are_exact_beyond_double_precision():
    offsets = [-(10**6), -56, -55, -50, *range(99), 148, 153, 154, 400]
    df = table(
        "id long, amount decimal(30,2)",
        [(2**60 + offset, Decimal(offset - 10**26).scaleb(-2)) for offset in offsets],
    )
    expected = _brute_force_tighten(df)
    assert all(removed_count > 2 for *_, removed_count in expected)
    assert_rows(stable_outlier_bounds(df), expected, tolerance=0)


def test_stable_bounds_drop_infinite_values():
    df = single_column_df(
        "x double", [float("-inf"), *map(float, range(20)), float("inf")]
    )
    assert_rows(stable_outlier_bounds(df), [("x", 2, -9.5, 28.5, 20, 2)])


def test_stable_bounds_on_orders_match_brute_force(spark, shop_folder):
    expected = _brute_force_tighten(
        read(spark, shop_folder, ORDERS).select(ORDER_MEASURES)
    )
    assert_rows(
        shop_checks.stable_outlier_bounds(spark, shop_folder), expected, tolerance=0
    )
