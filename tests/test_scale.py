"""Tests for the query plan properties required to run at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators import joins, runs, timeline
from plumbline.operators.checks import check_orphans
from plumbline.operators.keys import screen_orphans
from plumbline.operators.ranking import number_rows
from plumbline.operators.reconciliation import cell_changes
from plumbline.queries import checks, estimates, history, profiling
from plumbline.scratch import stage, stage_result
from plumbline.sources.tables import KeyedTable
from tests import building
from tests.comparing import assert_rows


def executed_plan(df: DataFrame) -> str:
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    plan = output.getvalue().split("== Initial Plan ==")[0]
    assert not re.search("Python|InPandas|Cartesian|NestedLoop", plan)
    return plan


def test_profiling_scans_table_once_per_fifty_columns(spark, shop_folder):
    assert (
        executed_plan(profiling.profile_table(spark, shop_folder)).count("FileScan")
        == 1
    )
    assert (
        executed_plan(profiling.profile_wide_table(spark, shop_folder)).count(
            "FileScan"
        )
        == 4
    )


def test_unrequested_statistics_read_no_columns(spark, shop_folder):
    plan = executed_plan(profiling.profile_row_count(spark, shop_folder))
    assert plan.count("ReadSchema: struct<>") == plan.count("FileScan") == 3


def test_sketches_do_not_shuffle_values(spark, shop_folder):
    assert "hashpartitioning" not in executed_plan(
        estimates.approx_distinct(spark, shop_folder)
    )


def test_filters_are_pushed_down_to_scan(spark, shop_folder, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    outliers_plan = executed_plan(checks.check_outliers(spark, shop_folder))
    assert (
        "LessThan(amount,-110.00)" in outliers_plan
        and "struct<amount:decimal(12,2)>" in outliers_plan
    )
    assert (
        executed_plan(history.null_drift(spark, shop_folder)).count(
            "EqualTo(profiled_at"
        )
        == 2
    )


def test_screen_orphans_shuffles_once_and_check_orphans_twice(spark, as_if_large):
    child_df = spark.range(1_000)
    parent_df = spark.range(0, 1_000, 2)
    screen_plan = executed_plan(screen_orphans(child_df, "id", parent_df, "id"))
    check_plan = executed_plan(check_orphans(child_df, "id", parent_df, "id"))
    assert (screen_plan.count("Exchange"), check_plan.count("Exchange")) == (1, 2)
    assert "Join" not in screen_plan and "Sort" not in screen_plan


def test_cell_changes_preaggregates_by_key_and_shuffles_native_types(spark):
    df = spark.range(100).selectExpr("id", "id / 4 AS share", "id > 5 AS flag")
    baseline_df, current_df = (
        df.withColumn("n", F.col("id").cast(data_type))
        for data_type in ("smallint", "int")
    )
    plan = executed_plan(cell_changes(baseline_df, current_df, "id"))
    assert re.search(r"Exchange hashpartitioning\(key.*\n.*partial_min", plan)
    assert plan.count("hashpartitioning(key") == 1 and "as string" not in plan


@pytest.fixture
def one_spike() -> DataFrame:
    """Build nine runs of two columns; one column's null rate and row count spike in the last run."""
    stable_profiles = [
        building.make_column_profile(run, name, null_pct=2.0)
        for name in "ba"
        for run in range(1, 10)
    ]
    return building.history(
        *stable_profiles[:-1],
        building.make_column_profile(9, "a", null_pct=50.0, row_count=900),
    )


@pytest.fixture
def joined_rows(monkeypatch) -> list[tuple[int, int]]:
    """Record the row counts on both sides of each join between runs and their baselines."""
    row_counts = []

    def spy_with_baseline(
        current_df: DataFrame, baseline_df: DataFrame, *args
    ) -> DataFrame:
        row_counts.append((current_df.count(), baseline_df.count()))
        return runs.with_baseline(current_df, baseline_df, *args)

    monkeypatch.setattr(timeline, "with_baseline", spy_with_baseline)
    return row_counts


def test_threshold_sweep_joins_only_rows_that_trigger_alerts(one_spike, joined_rows):
    alert_counts_df = timeline.threshold_sweep(one_spike)
    assert alert_counts_df.where("alert_count = 1").count() == 8
    assert joined_rows == [(1, 1), (1, 1)]
    assert executed_plan(alert_counts_df).count("SortMergeJoin [table_name") == 2


def test_drift_backfill_joins_only_rows_that_trigger_failures(one_spike, joined_rows):
    failures_df = timeline.drift_backfill(one_spike)
    assert_rows(
        failures_df.select("check_type"), [("null_drift",), ("row_count_anomaly",)]
    )
    assert joined_rows == [(1, 1)]
    plan = executed_plan(failures_df)
    assert (
        plan.count("hashpartitioning(table_name") == 2 and "REPARTITION_BY_NUM" in plan
    )


def test_filtered_read_drops_unmatched_keys_before_shuffle(spark, tmp_path):
    df = spark.range(1_000).withColumn("parent", F.col("id") % 100)
    keyed_table = KeyedTable(spark, str(tmp_path), df.schema, ["id"])
    keyed_table.upsert(df)
    keyed_table.upsert(df.where("id < 500"), withdraw=F.lit(True))
    affected_keys_df = stage(spark.range(1).toDF("parent")).rows
    filtered_df = keyed_table.read(
        lambda versions_df: versions_df.join(affected_keys_df, "parent", "left_semi")
    )
    assert re.search(
        r"(?s)Exchange hashpartitioning.*BroadcastHashJoin", executed_plan(filtered_df)
    )
    assert_rows(filtered_df, df.where("id >= 500 AND parent = 0"))


def test_stage_result_removes_intermediate_data(spark):
    intermediates = []

    def compute() -> DataFrame:
        intermediates.append(stage(spark.range(5)))
        return intermediates[0].rows.where("id > 2")

    assert_rows(stage_result(compute).rows, [(3,), (4,)])
    assert not intermediates[0].folder.exists()


def test_lookup_avoids_skew_on_hot_and_null_keys(
    spark, as_if_large, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr(joins, "ROWS_PER_PART", 100)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(9_000, numPartitions=30).selectExpr(key_expr)
    lookup_table = stage(spark.range(9_000).selectExpr("id AS key", "2 * id AS twice"))

    joined_df = joins.lookup(skewed_df, lookup_table, "key")
    joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(joined_pdf) == 9_000
        and (joined_pdf.twice == 2 * joined_pdf.key).sum() == 6_000
    )
    assert joined_pdf.task.value_counts().max() < 9_000 / 6


def test_number_rows_distributes_duplicates_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(1_000, numPartitions=8).select(
        F.lit("same").alias("text")
    )
    numbered_df = number_rows(duplicates_df, ["text"], "n").rows
    assert len(numbered_df.inputFiles()) > 1 and "Window" not in executed_plan(
        numbered_df
    )
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 1_001))


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    flaky_df = spark.range(1_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    staged = stage(flaky_df, total=F.sum("id"))
    assert (staged.count, staged.metrics["total"]) == (1_000, sum(range(1_000)))
    assert_rows(staged.rows, spark.range(1_000))
    assert_rows(store.publish("ids", flaky_df), spark.range(1_000))
