import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.operators.nested import profile_nested
from plumbline.operators.profile import profile_tables, top_values
from tests.building import INF, NAN, single_column_df, table
from tests.comparing import assert_rows

TEXT_STRATEGY = st.sampled_from(
    ["", " ", "a", "A", "a ", "é", "e\N{COMBINING ACUTE ACCENT}", None]
)
INTEGER_STRATEGY = st.none() | st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)


@given(st.lists(st.tuples(INTEGER_STRATEGY, TEXT_STRATEGY), min_size=20))
def test_profile_matches_python_reference(rows):
    rows += [(2**62, None), (2**62 + 1, "")]
    numbers, texts = (
        [v for v in values if v is not None] for values in zip(*rows, strict=True)
    )
    profile_df = profile_tables({"t": table("n long, s string", rows).repartition(3)})
    row_count = len(rows)
    empty_count = texts.count("")
    min_value = float(min(numbers))
    max_value = float(max(numbers))
    assert_rows(
        profile_df.drop("table_name", "null_pct"),
        [
            (
                "n",
                "bigint",
                row_count,
                row_count - len(numbers),
                len(set(numbers)),
                min_value,
                max_value,
                0,
            ),
            (
                "s",
                "string",
                row_count,
                row_count - len(texts),
                len(set(texts)),
                None,
                None,
                empty_count,
            ),
        ],
    )


def test_nan_is_max_and_signed_nans_and_zeros_are_normalized():
    df = single_column_df("x double", [NAN, -NAN, 0.0, -0.0, -INF, None])
    assert_rows(
        profile_tables({"t": df}), [("t", "x", "double", 6, 1, 16.67, 3, -INF, NAN, 0)]
    )


def test_empty_table_has_zero_counts_and_undefined_null_pct():
    profile_df = profile_tables({"t": table("n int, s string", [])})
    assert_rows(
        profile_df.drop("column_name", "data_type"),
        [("t", 0, 0, None, 0, None, None, 0)] * 2,
    )


def test_distinct_count_compares_nested_values_by_content(spark):
    df = spark.sql("""
        SELECT list, pairs, array(named_struct('m', pairs)) AS deep, parse_json(json) AS loose,
            word COLLATE UTF8_LCASE AS caseless
        FROM VALUES
            (array(1, 2), map('a', 1, 'b', 2), '{"a": 1, "b": 2}', 'x'),
            (array(2, 1), map('b', 2, 'a', 1), '{"b": 2, "a": 1}', 'X'),
            (array(), map('A', 1, 'b', 2), '""', ''),
            (NULL, NULL, NULL, NULL) AS t(list, pairs, json, word)
    """)
    columns = ["column_name", "null_count", "distinct_count", "empty_string_count"]
    assert_rows(
        profile_tables({"t": df}).select(columns),
        [
            ("list", 1, 3, 0),
            ("pairs", 1, 2, 0),
            ("deep", 0, 3, 0),
            ("loose", 1, 2, 0),
            ("caseless", 1, 3, 1),
        ],
    )


def test_profiles_nested_field_paths():
    df = table(
        "id int, card struct<brand:string>, tags array<string>, attrs map<string,array<int>>",
        [
            (1, {"brand": ""}, [], [("k", [1, 1, None]), ("K", [2])]),
            (2, {"brand": None}, None, []),
            (3, None, None, None),
        ],
    )
    assert_rows(
        profile_nested(df),
        [
            ("card.brand", 2, 1, 1, 1),
            ("tags[]", 0, 0, 0, 0),
            ("attrs.k[]", 3, 1, 1, 0),
            ("attrs.K[]", 1, 0, 1, 0),
        ],
    )
    assert profile_nested(df.select("id")).isEmpty()


def test_top_values_break_ties_lexicographically_and_exclude_nulls():
    df = table(
        "n int, nothing int",
        [(n, None) for n in [9, 9, 10, 10, 3, 20, None, None, None]],
    )
    top_values_df = top_values({"t": df}, k=3).drop("table_name")
    assert_rows(top_values_df, [("n", 1, "10", 2), ("n", 2, "9", 2), ("n", 3, "20", 1)])


def _generate_skewed_columns(row_count: int) -> dict[str, list]:
    rng = random.Random(1)
    return {
        "ids": [3e9 + i for i in range(row_count)],
        "tail": [rng.paretovariate(0.5) for _ in range(row_count)],
        "hot": [
            rng.choice([5.0, rng.random(), rng.uniform(0, 99)])
            for _ in range(row_count)
        ],
        "sparse": [
            rng.random() if rng.random() < 0.002 else None for _ in range(row_count)
        ],
    }
