from plumbline.operators.snapshots import (
    null_drift_by_segment,
    row_change_breakdown,
    value_drift,
)
from tests.building import single_column_df, table
from tests.comparing import assert_rows


def test_null_segment_is_included_and_missing_segment_has_no_rate():
    baseline_df = table(
        "feed string, x int, gone int", [(None, None, 1), *[(None, 1, 1)] * 9]
    )
    current_df = table(
        "feed string, x string", [(None, None), (None, ""), ("new", None)]
    )
    assert_rows(
        null_drift_by_segment(baseline_df, current_df, "feed"),
        [
            (None, "x", 10, 2, 10.0, 50.0, 0, True),
            ("new", "x", 0, 1, None, 100.0, 1, False),
        ],
    )


def test_value_drift_infers_categorical_columns_from_baseline_only():
    schema = "state string, emptied string, free string, unfilled string"
    baseline_df = table(
        schema, [("a", "x", "1", None), ("", "x", "2", None), (None, "x", "3", None)]
    )
    current_df = table(
        schema, [(state, None, "1", "u") for state in ("a", "A", "a ", "a")]
    )
    assert_rows(
        value_drift(baseline_df, current_df, max_values=2),
        [
            ("state", "a", 1, 2, 50.0, 50.0, "kept"),
            ("state", "", 1, 0, 50.0, 0.0, "vanished"),
            ("state", "A", 0, 1, 0.0, 25.0, "new"),
            ("state", "a ", 0, 1, 0.0, 25.0, "new"),
            ("emptied", "x", 3, 0, 100.0, None, "vanished"),
        ],
    )


def test_row_change_breakdown_sums_to_row_count_difference():
    baseline_df = single_column_df("id int", [1, 1, 1, 2, None])
    current_df = single_column_df("id long", [2, 2, 3, 4, None, None, None])
    assert_rows(
        row_change_breakdown(baseline_df, current_df, "id"), [(5, 7, 2, 1, 1, -1, 2)]
    )
    assert_rows(
        row_change_breakdown(baseline_df.limit(0), current_df.limit(0), "id"),
        [(0,) * 7],
    )
