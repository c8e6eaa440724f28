from decimal import Decimal

from pyspark.sql import functions as F

from plumbline.operators.reconciliation import cell_changes, distribution_drift
from tests.building import NAN, day, single_column_df, table
from tests.comparing import assert_rows


def test_cell_changes_compares_only_keys_with_one_distinct_row_per_side():
    baseline_df = table(
        "id int, zip int, note string, gone string",
        [(1, 137, "a", "x"), (1, 137, "a", "x"), (2, 5, None, "x"), (3, 1, "", "x")]
        + [(4, 1, "a", "x"), (4, 1, "a", None), (5, 1, "a", "x"), (5, 2, "a", "x")]
        + [(None, 1, "a", "x")],
    )
    current_df = table(
        "id long, note string, zip string",
        [
            (1, "a", "00137"),
            (2, "", "5"),
            (3, None, "1"),
            (4, "a", "1"),
            (None, "b", "2"),
        ],
    )
    assert_rows(
        cell_changes(baseline_df, current_df, "id"),
        [("note", 3, 1, 1, 1, 1, 0), ("zip", 3, 1, 2, 0, 0, 1)],
    )
    assert_rows(
        cell_changes(baseline_df.limit(0), current_df, "id"),
        [(name, *[0] * 6) for name in ("note", "zip")],
    )


def test_cell_changes_matches_string_comparison_for_all_types():
    cases = {
        "widened": ("smallint", 7, "bigint", 7, "unchanged"),
        "rescaled": (
            "decimal(5,1)",
            Decimal(1),
            "decimal(5,2)",
            Decimal(1),
            "rewritten",
        ),
        "now_decimal": ("int", 1, "decimal(5,2)", Decimal(1), "rewritten"),
        "now_double": ("float", 0.1, "double", 0.1, "unchanged"),
        "zero": ("double", -0.0, "double", 0.0, "unchanged"),
        "nan": ("double", NAN, "double", NAN, "unchanged"),
        "now_time": ("date", day(1).date(), "timestamp_ntz", day(1), "rewritten"),
        "later": ("timestamp_ntz", day(1), "timestamp_ntz", day(1, 0, 1), "rewritten"),
        "flag": ("boolean", False, "boolean", None, "became_null"),
        "bytes": ("binary", None, "binary", b"", "became_filled"),
        "map": (
            "map<int,int>",
            {1: 2, 3: 4},
            "map<int,int>",
            {3: 4, 1: 2},
            "unchanged",
        ),
    }
    old_types, old_values, new_types, new_values, outcomes = zip(
        *cases.values(), strict=True
    )

    def make_duplicated_df(data_types: tuple, values: tuple):
        fields = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(cases, data_types, strict=True)
        )
        return table(f"id int, {fields}", [(1, *values)] * 2)

    changes = cell_changes(
        make_duplicated_df(old_types, old_values),
        make_duplicated_df(new_types, new_values),
        "id",
    ).collect()
    expected = dict(zip(cases, outcomes, strict=True))
    assert {
        row.column_name for row in changes if row[expected[row.column_name]] == 1
    } == set(cases)


def test_timestamps_with_same_local_time_are_unchanged(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    baseline_df, current_df = (
        spark.range(1).withColumn(
            "at", F.lit(f"2025-10-26T0{hour}:30:00Z").cast("timestamp")
        )
        for hour in (0, 1)
    )
    assert_rows(cell_changes(baseline_df, current_df, "id"), [("at", 1, 0, 1, 0, 0, 0)])


def test_keys_that_collide_when_cast_to_double_are_ambiguous():
    baseline_df = table("id long, n int", [(2**60, 1), (2**60 + 1, 1)])
    current_df = table("id double, n int", [(2.0**60, 1)])
    assert_rows(cell_changes(baseline_df, current_df, "id"), [("n", 0, 1, 0, 0, 0, 0)])


def test_cell_changes_is_empty_for_key_only_tables():
    ids_df = single_column_df("id int", [1, 1, None])
    assert_rows(cell_changes(ids_df, ids_df, "id"), [])


def test_distribution_drift_reports_max_cdf_distance(any_size):
    large_value = 2**60
    baseline_df = table(
        "n int, big long, same decimal(3,1), unfilled int, retyped int",
        [(n, large_value + n, Decimal(n), None, n) for n in (1, 2, 3, 4)],
    )
    current_df = table(
        "n decimal(9,2), big long, same int, unfilled int, retyped string",
        [(Decimal(n + 2), large_value + n - 1, n, n, "x") for n in (1, 2, 3, 4)] * 2,
    )
    assert_rows(
        distribution_drift(baseline_df, current_df),
        [
            ("n", 4, 8, 0.5, 2.0, "up"),
            ("big", 4, 8, 0.25, float(large_value), "down"),
            ("same", 4, 8, 0.0, 1.0, "none"),
            ("unfilled", 0, 8, None, None, None),
        ],
    )
