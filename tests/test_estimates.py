"""Tests that each estimate stays within its stated error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from plumbline.operators import sketches
from plumbline.operators.keys import screen_orphans
from plumbline.operators.scans import sample_rows
from plumbline.queries import estimates
from plumbline.queries.shop import ORDERS, PAYMENTS, TRAITS, read
from tests.building import INF, NAN, single_column_df, table
from tests.comparing import assert_rows


def _non_null_values(df: DataFrame) -> dict[str, list]:
    """Collect non-null values by column, using a single NaN object so sets deduplicate NaNs."""
    columns = zip(df.columns, zip(*df.collect()), strict=True)
    return {
        name: [v if v == v else NAN for v in values if v is not None]
        for name, values in columns
    }


@pytest.fixture(scope="module")
def shop(spark, shop_folder) -> dict[str, dict[str, list]]:
    table_names = (ORDERS, PAYMENTS, TRAITS)
    return {
        name: _non_null_values(read(spark, shop_folder, name)) for name in table_names
    }


def _is_close_count(estimate: int, values) -> bool:
    return estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_distinct_estimates(spark, shop_folder, shop):
    rows = estimates.approx_distinct(spark, shop_folder).collect()
    assert len(rows) == len(shop[ORDERS]) + len(shop[TRAITS])
    for row in rows:
        values = shop[row.table_name][row.column_name]
        assert row.non_null_count == len(values) >= row.distinct_estimate
        assert _is_close_count(row.distinct_estimate, values)


def test_sketches_match_exact_profile_on_edge_cases():
    df = table(
        "text string, x double, none int, list array<int>, pairs map<string,int>",
        [
            ("", NAN, None, [1, None], [("a", 1), ("b", 2)]),
            ("", 0.0, None, [None, 1], [("b", 2), ("a", 1)]),
            (None, -0.0, None, [1], None),
            (None, INF, None, None, None),
        ],
    )
    assert_rows(
        sketches.estimate_distinct(df),
        [("text", 2, 1), ("x", 4, 3), ("none", 0, 0), ("list", 3, 3), ("pairs", 2, 1)],
    )
    assert_rows(sketches.find_frequent_values(df), [("text", "", 2, 2)])
    assert_rows(
        sketches.estimate_percentiles(df),
        [("x", 2, 0.0, 0.0, 0.0, 0.0, None, None), ("none", 0, *[None] * 6)],
    )


def test_percentile_estimates(spark, shop_folder, shop):
    for row in estimates.approx_percentiles(spark, shop_folder).collect():
        values = sorted(
            float(v) for v in shop[row.table_name][row.column_name] if math.isfinite(v)
        )
        assert row.value_count == len(values)
        for percentile in (25, 50, 75, 95) if values else ():
            estimate = row[f"p{percentile}"]
            assert estimate in values
            assert (
                bisect_left(values, estimate)
                <= (percentile + 0.5) / 100 * len(values) + 1
            )
            assert (
                bisect_right(values, estimate)
                >= (percentile - 0.5) / 100 * len(values) - 1
            )
        if values and row.p75 > row.p25:
            assert row.upper_bound == pytest.approx(
                2.5 * row.p75 - 1.5 * row.p25, abs=0.01
            )


def _assert_dominant_values(actual_df: DataFrame, columns: dict[str, list]) -> None:
    reported = {(row.column_name, row.value): row for row in actual_df.collect()}
    for name, values in columns.items():
        for value, count in Counter(values).items():
            row = reported.pop((name, str(value)), None)
            if row is None:
                assert count < 0.01 * len(values)
            else:
                assert count >= 0.005 * len(values) and row.non_null_count == len(
                    values
                )
                assert abs(row.count_estimate - count) <= 0.001 * len(values)
    assert not reported


def test_frequent_value_estimates_for_orders(spark, shop_folder, shop):
    discrete_columns = {
        name: v for name, v in shop[ORDERS].items() if v and type(v[0]) in (str, int)
    }
    _assert_dominant_values(
        estimates.approx_top_values(spark, shop_folder), discrete_columns
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(100_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS n"
    )
    _assert_dominant_values(sketches.find_frequent_values(df), _non_null_values(df))


def test_distinct_counts_rolled_up_from_daily_sketches(spark, shop_folder):
    orders_df = read(spark, shop_folder, ORDERS).select(
        "loaded_at", "id", "customer_id", "email"
    )
    orders_by_day = {}
    for order in orders_df.collect():
        orders_by_day.setdefault(order.loaded_at.date(), []).append(order.asDict())

    rows = estimates.approx_distinct_rollup(spark, shop_folder).collect()
    assert len(rows) == 3 * len(orders_by_day)
    for row in rows:
        window_estimates = {
            1: row.day_distinct,
            7: row.week_distinct,
            math.inf: row.to_date_distinct,
        }
        for window_days, estimate in window_estimates.items():
            days = [
                day
                for day in orders_by_day
                if 0 <= (row.load_day - day).days < window_days
            ]
            values = {
                order[row.column_name] for day in days for order in orders_by_day[day]
            }
            assert _is_close_count(estimate, values - {None})


def test_orphan_screen_finds_orphaned_payments(spark, shop_folder, shop):
    order_ids = set(shop[ORDERS]["id"])
    orphans = Counter(key for key in shop[PAYMENTS]["order_id"] if key not in order_ids)
    actual = dict(estimates.approx_orphan_screen(spark, shop_folder).collect())
    assert actual.items() <= orphans.items() and len(actual) >= 0.95 * len(orphans) - 2


def test_orphan_screen_never_flags_valid_keys(spark, any_size):
    parent_df = spark.range(0, 40_000, 2)
    child_df = spark.range(80_000).selectExpr("int(nullif(id div 2, 0)) AS parent")
    orphans = screen_orphans(child_df, "parent", parent_df, "id").collect()
    assert all(key % 2 == 1 and count == 2 for key, count in orphans)
    assert len(orphans) >= 0.99 * 20_000
    single_key_df = single_column_df("parent long", [1, None])
    assert_rows(
        screen_orphans(single_key_df, "parent", parent_df.limit(0), "id"), [(1, 1)]
    )


def test_orphan_screen_handles_negative_extreme_and_string_keys():
    cases = {"long": [-(2**63), -9, -8, -1, 0, 2**63 - 1], "string": [*"abc", ""]}
    for data_type, keys in cases.items():
        child_df, parent_df = (
            single_column_df(f"key {data_type}", values)
            for values in (keys * 2, keys[1::3])
        )
        orphans = [(key, 2) for key in keys if key not in keys[1::3]]
        assert_rows(screen_orphans(child_df, "key", parent_df, "key"), orphans)


def test_sample_size_is_correct_when_partitions_share_a_file_name(spark, tmp_path):
    df = spark.range(1_200, numPartitions=1).selectExpr("id", "id div 4 AS hour")
    df.write.partitionBy("hour").parquet(f"{tmp_path}/a table")
    assert len({file.name for file in tmp_path.rglob("*.parquet")}) == 1
    sample = sample_rows(spark.read.parquet(f"{tmp_path}/a table"), 0.1).collect()
    assert abs(len(sample) - 120) <= 2 * math.sqrt(1_200) + 2

    moved_path = (tmp_path / "a table").rename(tmp_path / "moved")
    assert_rows(sample_rows(spark.read.parquet(str(moved_path)), 0.1), sample)


def test_sampled_profile_is_within_tolerance_and_deterministic_across_file_splits(
    spark, shop_folder, shop, configure
):
    profile = estimates.profile_sampled(spark, shop_folder).collect()
    row_count = len(shop[ORDERS]["loaded_at"])
    (sample_size,) = {row.sampled_rows for row in profile}
    assert abs(sample_size - row_count / 10) <= 2 * math.sqrt(row_count) + 2
    for row in profile:
        values = shop[ORDERS][row.column_name]
        assert row.row_count == row_count and row.distinct_count <= len(set(values))
        assert abs(
            row.null_pct - 100 * (1 - len(values) / row_count)
        ) <= 300 / math.sqrt(sample_size)
        assert row.min_value is None or row.min_value in map(float, values)

    configure("spark.sql.files.maxPartitionBytes", "20000")
    assert_rows(estimates.profile_sampled(spark, shop_folder), profile)


def test_sampled_rich_profile_is_within_tolerance(spark, shop_folder, shop):
    profile_df = estimates.profile_rich_sampled(spark, shop_folder).filter(
        f"table_name = '{ORDERS}'"
    )
    row_count = len(shop[ORDERS]["loaded_at"])
    tolerance = 3 * row_count / math.sqrt(row_count / 10)
    for row in profile_df.collect():
        values = shop[ORDERS][row.column_name]
        assert (
            row.row_count == row_count
            and abs(row.null_count - (row_count - len(values))) <= tolerance
        )
        if row.p50 is not None:
            assert (
                sum(value < row.p50 for value in values) <= len(values) / 2 + tolerance
            )
            assert (
                sum(value > row.p50 for value in values) <= len(values) / 2 + tolerance
            )
