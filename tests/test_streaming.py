"""Tests for streaming checks with out-of-order rows, restarts and retried batches."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.folders import Folder
from plumbline.scratch import get_scratch_dir
from plumbline.sources.tables import PartitionedTable
from plumbline.streaming.alerts import watch_findings, watch_null_drift
from plumbline.streaming.feeds import CSV, PARQUET, read_feed, replay
from plumbline.streaming.keys import watch_orphans, watch_parents, watch_unique
from plumbline.streaming.profiles import watch_hours, watch_load_gaps, watch_profile
from plumbline.streaming.routing import watch_rows
from plumbline.streaming.runner import StreamRunner
from tests.building import (
    day,
    profile_deliveries_df,
    raw_findings_df,
    history,
    make_raw_finding,
    single_column_df,
    make_column_profile,
    table,
)
from tests.comparing import assert_rows


class CrashBeforeCommit(StreamRunner):
    """Runner that fails after writing a batch's results but before Spark commits the batch."""

    def for_each_batch(self, name, stream_df, output_mode, handler, large_state=False):
        def process_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return super().for_each_batch(
            name, stream_df, output_mode, process_then_fail, large_state
        )


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one DataFrame per stream, run the check from its checkpoint, and read the result."""

    def append_and_run(
        check, *dfs: DataFrame, retry_batch=False, file_format=PARQUET
    ) -> DataFrame:
        streams = []
        for index, df in enumerate(dfs):
            feed_dir = f"{tmp_path}/feed_{index}"
            df.coalesce(1).write.save(
                feed_dir, file_format.name, "append", **file_format.options
            )
            streams.append(read_feed(spark, feed_dir, df.schema, file_format))
        if retry_batch:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                check(*streams, CrashBeforeCommit(str(tmp_path))).wait()
        monitor = check(*streams, StreamRunner(str(tmp_path)))
        monitor.wait()
        return monitor.read()

    return append_and_run


def loads_df(*rows: tuple) -> DataFrame:
    return table("id long, loaded_at timestamp_ntz", rows)


def test_running_profile_counts_retried_batch_once(deliver):
    deliver(watch_profile, table("n int, s string", [(1, ""), (None, "a")]))
    assert_rows(
        deliver(
            watch_profile,
            table("n int, s string", [(9, "a"), (1, None)]),
            retry_batch=True,
        ),
        [("n", 4, 1, 25.0, 1.0, 9.0, 0, 2), ("s", 4, 1, 25.0, None, None, 1, 2)],
    )


def test_empty_stream_returns_no_rows():
    assert replay([loads_df()], watch_profile, deliveries=1).isEmpty()
    routing_check = partial(watch_rows, faults={"no id": F.isnull("id")})
    assert replay([loads_df()], routing_check, deliveries=1).isEmpty()


def test_late_row_updates_hourly_window_after_far_future_event(deliver):
    check = partial(
        watch_hours, happened_at="loaded_at", measures={"ids": F.count("id")}
    )
    future_time = datetime(2052, 1, 1)
    deliver(check, loads_df((1, day(9, 2, 5)), (2, future_time), (3, None)))
    updated_df = deliver(check, loads_df((None, day(9, 2, 59))), retry_batch=True)
    assert_rows(updated_df, [(day(9, 2), 2, 1), (future_time, 1, 1)])


def test_detects_duplicate_keys_across_batches(spark, deliver):
    check = partial(watch_unique, key="id", loaded_at="loaded_at")
    first_result_df = deliver(
        check, loads_df((1, day(9)), (2, day(1)), (2, day(1)), (None, day(1)))
    )
    assert_rows(first_result_df, [(2, 2, day(1), day(1))])
    assert_rows(
        deliver(
            check,
            loads_df((1, day(2)), (2, day(3)), (3, day(3)), (None, day(3))),
            retry_batch=True,
        ),
        [(1, 2, day(2), day(9)), (2, 3, day(1), day(3))],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_orphans_are_appended_exactly_once(deliver, any_size):
    check = partial(
        watch_orphans,
        name="id",
        target=single_column_df("n int", [1, 1]),
        target_name="n",
    )
    deliver(check, loads_df(*[(1, day(1))] * 20, (2, day(1)), (None, day(1))))
    orphans_df = deliver(check, loads_df(*[(2, day(1))] * 20), retry_batch=True)
    assert_rows(orphans_df, [(2, day(1))] * 21)


def test_orphan_compaction_does_not_duplicate_retried_batch(deliver, monkeypatch):
    monkeypatch.setattr(PartitionedTable, "COMPACT_AFTER", 2)
    check = partial(
        watch_orphans, name="id", target=single_column_df("n int", []), target_name="n"
    )
    for batch_id in range(4):
        orphans_df = deliver(
            check, loads_df((batch_id, day(1))), retry_batch=batch_id == 2
        )
    assert_rows(orphans_df, [(batch_id, day(1)) for batch_id in range(4)])
    assert len({Path(file).parent for file in orphans_df.inputFiles()}) == 3


def test_replay_removes_temporary_input_files(spark):
    scratch_dir = Folder(spark, f"{get_scratch_dir(spark)}/plumbline")
    check = partial(watch_unique, key="id", loaded_at="loaded_at")
    duplicates_df = replay([loads_df((1, day(1)), (1, day(2)))], check, deliveries=1)
    assert duplicates_df.count() == 1 and not scratch_dir.find("feeds-*")


def test_null_drift_reads_distant_runs_only_for_columns_missing_from_adjacent_runs(
    deliver, store, monkeypatch
):
    profiles = [make_column_profile(n, null_pct=1.0) for n in range(1, 9)]
    profiles += [
        make_column_profile(1, "rare", null_pct=1.0),
        make_column_profile(8, "rare", null_pct=2.0),
    ]
    store.history.merge(history(*profiles))
    requested_runs = set()
    original_read = store.history.read

    def spy_read(runs=None):
        requested_runs.update(runs or ())
        return original_read(runs)

    monkeypatch.setattr(store.history, "read", spy_read)
    check = partial(watch_null_drift, history=store.history)

    deliver(
        check,
        profile_deliveries_df(
            make_column_profile(5, null_pct=9.0, delivery_id=1, received_at=day(20))
        ),
    )
    assert requested_runs == {day(4), day(5), day(6)}
    late_profile = make_column_profile(
        5, "rare", null_pct=0.5, delivery_id=2, received_at=day(20)
    )
    assert_rows(
        deliver(check, profile_deliveries_df(late_profile)).select(
            "column_name", "profiled_at", "baseline_at"
        ),
        [("c", day(5), day(4)), ("rare", day(8), day(5))],
    )


def test_violations_are_updated_and_retracted_as_earlier_parents_arrive(deliver):
    def run_parent_check(
        children: list[tuple], parents: list[tuple], **options
    ) -> DataFrame:
        child_df = table("id long, parent_id long, loaded_at timestamp_ntz", children)
        check = partial(watch_parents, grace=timedelta(hours=1))
        violations_df = deliver(check, child_df, loads_df(*parents), **options)
        return violations_df.select("id", "parent_loaded_at", "violation_type")

    children = [(1, 10, day(1)), (2, 20, day(1)), (3, None, day(1))]
    missing_parent = (2, None, "parent_missing")
    assert_rows(
        run_parent_check(children, [(30, day(1))]),
        [(1, None, "parent_missing"), missing_parent],
    )
    assert_rows(
        run_parent_check(
            [(4, 30, day(9)), (5, 10, day(2))], [(10, day(5))], retry_batch=True
        ),
        [(1, day(5), "parent_late"), missing_parent, (5, day(5), "parent_late")],
    )
    assert_rows(
        run_parent_check([], [(10, day(1, 1)), (10, day(7))], retry_batch=True),
        [missing_parent],
    )


def test_every_row_is_routed_to_exactly_one_table(spark, deliver, tmp_path):
    check = partial(
        watch_rows, faults={"large": F.col("id") > 5, "even": F.col("id") % 2 == 0}
    )
    deliver(check, loads_df((1, day(1)), (8, day(1))))
    quarantined_df = deliver(check, loads_df((None, day(2)), (2, day(2))))
    assert_rows(quarantined_df, [(8, day(1), ["large", "even"]), (2, day(2), ["even"])])
    assert_rows(spark.read.parquet(f"{tmp_path}/clean"), [(1, day(1)), (None, day(2))])


def test_late_load_splits_existing_gap(deliver):
    check = partial(watch_load_gaps, feed="id", loaded_at="loaded_at", until=day(10))
    assert_rows(
        deliver(
            check, loads_df((1, day(1)), (1, day(1, 0, 59)), (1, day(7)), (1, day(11)))
        ),
        [(1, day(1, 0, 59), day(7), 144), (1, day(7), None, 72)],
    )
    assert_rows(
        deliver(
            check,
            loads_df((1, day(3, 1)), (1, day(5)), (1, day(8)), (None, day(1))),
            retry_batch=True,
        ),
        [(1, day(1, 0, 59), day(3, 1), 49)],
    )


def test_detects_stale_feed_without_new_batches(deliver, monkeypatch):
    clock = Mock(now=Mock(return_value=day(2)))
    monitors = []
    monkeypatch.setattr("plumbline.streaming.profiles.datetime", clock)

    def check(stream_df, runner):
        monitors.append(
            watch_load_gaps(stream_df, runner, feed="id", loaded_at="loaded_at")
        )
        return monitors[-1]

    assert deliver(check, loads_df((1, day(1)))).isEmpty()
    clock.now.return_value = day(4)
    assert_rows(monitors[-1].read(), [(1, day(1), None, 72)])


def test_corrections_and_late_runs_raise_and_retract_drift_alerts(deliver, store):
    def run_drift_check(*arrivals: dict, **options) -> DataFrame:
        check = partial(watch_null_drift, history=store.history)
        return deliver(check, profile_deliveries_df(*arrivals), **options).select(
            "profiled_at", "baseline_at"
        )

    store.history.merge(
        history(
            make_column_profile(1, null_pct=1.0), make_column_profile(5, null_pct=4.0)
        )
    )
    assert_rows(
        run_drift_check(
            make_column_profile(6, null_pct=40.0, delivery_id=1, received_at=day(20))
        ),
        [(day(5), day(1)), (day(6), day(5))],
    )
    late_profile = make_column_profile(
        3, null_pct=2.0, delivery_id=2, received_at=day(21)
    )
    stale_profile = make_column_profile(
        6, null_pct=4.0, delivery_id=3, received_at=day(19)
    )
    assert_rows(
        run_drift_check(late_profile, stale_profile, retry_batch=True),
        [(day(6), day(5))],
    )
    assert_rows(
        store.history.read().select("null_pct"), [(1.0,), (2.0,), (4.0,), (40.0,)]
    )


def test_redelivered_finding_alerts_only_once(spark, deliver, tmp_path):
    duplicate_finding = make_raw_finding(
        "1", table_name="", detected_at="2025-03-01T23:00:00-09:30", detail='a\n"b"'
    )
    deliver(
        watch_findings,
        raw_findings_df(duplicate_finding, make_raw_finding("2", detected_at="soon")),
        file_format=CSV,
    )
    second_batch_df = raw_findings_df(
        duplicate_finding,
        make_raw_finding("3", 2, table_name=None),
        make_raw_finding("4", 2, severity="LOW"),
    )
    assert_rows(
        deliver(watch_findings, second_batch_df, retry_batch=True, file_format=CSV),
        [(day(2).date(), None, "outliers", 2, day(2))],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_findings")
    assert_rows(rejected_df.select("finding_id"), [("2",)])


def test_check_with_trigger_interval_stays_active(spark, tmp_path):
    feed_dir = Path(tmp_path, "feed")
    feed_dir.mkdir()
    stream_df = read_feed(spark, str(feed_dir), loads_df().schema)
    monitor = watch_profile(
        stream_df, StreamRunner(str(tmp_path), interval="100 milliseconds")
    )
    try:
        loads_df((1, day(1))).write.mode("append").parquet(str(feed_dir))
        monitor.queries[0].processAllAvailable()
        assert monitor.queries[0].isActive and monitor.read().count() == 2
    finally:
        monitor.stop()
