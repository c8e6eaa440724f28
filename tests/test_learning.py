import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.learning.families import classify_column_families
from plumbline.learning.joint_outliers import find_multivariate_outliers
from plumbline.learning.severity import evaluate_latest_run
from plumbline.learning.shapes import shape_drift
from plumbline.learning.trends import check_learned_null_thresholds, forecast_row_counts
from plumbline.operators.findings import (
    SEVERITIES,
    parse_timestamped_findings,
    split_latest_run,
)
from plumbline.operators.runs import latest_profile
from plumbline.queries import learned
from plumbline.queries.shop import PROFILES, RAW_FINDINGS, read
from tests.building import (
    raw_findings_df,
    history,
    make_raw_finding,
    rich_history,
    make_column_profile,
    table,
)
from tests.comparing import assert_rows


def test_forecast_accepts_steady_growth_and_flags_stalled_growth():
    days = [1, 2, 3, 8, 10]
    history_df = history(
        *(
            make_column_profile(n, table_name=t, row_count=1000 * n)
            for n in days
            for t in ("grew", "stalled")
        ),
        *(make_column_profile(n, table_name="young") for n in [*days[1:], 20]),
        make_column_profile(20, table_name="grew", row_count=20_100),
        make_column_profile(20, table_name="stalled", row_count=10_000),
    )
    assert_rows(
        forecast_row_counts(history_df),
        [
            ("grew", 20_100, 20_000.0, 200.0, False),
            ("stalled", 10_000, 20_000.0, 200.0, True),
        ],
    )


def test_null_thresholds_flag_increase_from_zero_and_allow_boundary_value():
    rates = {
        "jump": [0.0, 0.0, 0.0, 0.0, 0.0, 1.01],
        "on the limit": [0.1, 0.7, 1.0, 1.1, 9.0, 1.7],
        "too few": [None, 0.0, 0.0, 0.0, 0.0, 50.0],
    }
    history_df = history(
        *(
            make_column_profile(n + 1, c, null_pct=r)
            for c in rates
            for n, r in enumerate(rates[c])
        )
    )
    assert_rows(
        check_learned_null_thresholds(history_df).drop("table_name"),
        [("jump", 5, 0.0, 1.0, 1.01, True), ("on the limit", 5, 1.0, 1.7, 1.7, False)],
    )


def test_new_shapes_are_reported_only_in_patterned_columns():
    baseline_df = table(
        "code string, prose string", [(f"AB-{n}", "a " * n) for n in range(200)]
    )
    current_df = table(
        "code string, prose string", [(c, "!") for c in ("x-1", "9b", "10a", "", None)]
    )
    assert_rows(shape_drift(baseline_df, current_df), [("code", "9a", 2, "10a")])
    assert shape_drift(baseline_df.limit(0), current_df).isEmpty()


def test_scores_are_squared_mahalanobis_distances():
    points = np.random.default_rng(7).normal(size=(200, 3)) @ [
        [9, 2, 0],
        [0, 1, 0],
        [1, 0, 0.1],
    ]
    schema = "a double, b double, c double"
    columns = ["a", "b", "c"]
    training_df = table(schema, [*map(tuple, points.tolist()), (1e6, None, 1.0)])
    outliers = [(9.0, -2.0, 0.0), (0.0, 0.0, 5.0)]
    deviations = np.array(outliers) - points.mean(axis=0)
    scores = (
        (deviations @ np.linalg.inv(np.cov(points.T)) * deviations).sum(axis=1).tolist()
    )

    actual_df = find_multivariate_outliers(
        training_df, table(schema, [*outliers, (9.0, 2.0, 0.0)]), columns, max_score=9
    )
    assert_rows(
        actual_df,
        [(*point, score) for point, score in zip(outliers, scores, strict=True)],
    )


@pytest.mark.parametrize(
    "training",
    [[(1, 2), (2, 1)], [(n, 5) for n in range(9)], [(n, 3 * n + 1) for n in range(9)]],
    ids=["too few", "constant", "collinear"],
)
def test_no_row_is_scored_without_a_usable_model(training):
    training_df = table("a int, b int", training)
    current_df = table("a int, b int", [(99, -99)])
    assert find_multivariate_outliers(
        training_df, current_df, ["a", "b"], max_score=1
    ).isEmpty()


def test_severity_prediction_uses_change_magnitude_and_ignores_latest_labels():
    def make_drift_finding(
        finding_id: str, run: int, value: str, severity: str, **overrides
    ) -> dict:
        return (
            make_raw_finding(
                finding_id,
                run,
                current_value=value,
                baseline_value="10",
                severity=severity,
            )
            | overrides
        )

    training_rows = [
        make_drift_finding(str(n), 1, str(n), "HIGH" if n > 80 else "MEDIUM")
        for n in range(11, 120)
    ]
    holdout_rows = [
        *[make_drift_finding("large", 2, "110", "LOW")] * 2,
        make_drift_finding("small", 2, "20", "low"),
        make_drift_finding("no number", 2, "NaN", "LOW"),
        make_drift_finding("unseen", 2, "0", "LOW", category=None),
    ]
    assert_rows(
        evaluate_latest_run(
            parse_timestamped_findings(raw_findings_df(*training_rows, *holdout_rows))
        ),
        [
            ("large", "LOW", "HIGH"),
            ("small", None, "MEDIUM"),
            ("no number", "LOW", "MEDIUM"),
            ("unseen", "LOW", "MEDIUM"),
        ],
    )
    untrained_df = evaluate_latest_run(
        parse_timestamped_findings(raw_findings_df(make_raw_finding("only")))
    )
    assert_rows(untrained_df, [("only", "HIGH", "LOW")])


def test_severity_model_beats_per_category_majority_baseline_on_holdout_run(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    findings_df = parse_timestamped_findings(
        read(spark, folder, RAW_FINDINGS)
    ).distinct()
    training_rows, holdout_rows = (
        split_df.filter(F.col("severity").isin(*SEVERITIES)).collect()
        for split_df in split_latest_run(findings_df)
    )
    label_counts = defaultdict(Counter)
    for row in training_rows:
        label_counts[row.category][row.severity] += 1
    baseline_correct = sum(
        label_counts[row.category].most_common(1)[0][0] == row.severity
        for row in holdout_rows
    )

    correct_df = learned.severity_model(spark, folder).filter(
        "given_severity = predicted_severity"
    )
    assert correct_df.count() >= baseline_correct + 0.1 * len(holdout_rows)


def test_families_group_similar_columns_and_flag_outliers():
    def make_status_profile(name: str, data_type: str, null_pct: float) -> dict:
        return make_column_profile(
            1, name, data_type=data_type, distinct_count=4, null_pct=null_pct
        )

    typical_profiles = [
        make_status_profile(f"s{n}", ["text", "character varying"][n % 2], n / 2)
        for n in range(8)
    ]
    key_profiles = [
        make_column_profile(1, "id", distinct_count=100),
        make_column_profile(1, data_type="BIGINT", is_primary_key=True),
    ]
    families_df = classify_column_families(
        rich_history(
            *typical_profiles,
            make_status_profile("hollow", "string", 70.0),
            *key_profiles,
        )
    )
    assert_rows(
        families_df.drop("table_name", "column_name"),
        [("text: category", 9, [], False)] * 8
        + [("text: category", 9, ["null_pct"], True)]
        + [("whole number: key", 2, [], False)] * 2,
    )


def test_every_warehouse_column_has_one_family_and_few_are_outliers(spark, shop_folder):
    members = learned.column_families(spark, shop_folder).collect()
    columns_df = latest_profile(read(spark, shop_folder, PROFILES)).select(
        "table_name", "column_name"
    )
    assert_rows([row[:2] for row in members], columns_df)
    family_sizes = Counter(row.family for row in members)
    assert all(row.family_size == family_sizes[row.family] for row in members)
    assert sum(row.is_odd for row in members) < 0.25 * len(members)
