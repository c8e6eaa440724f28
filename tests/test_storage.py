from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from plumbline.plans.monitoring import merge_arrivals
from plumbline.scratch import (
    get_scratch_dir,
    short_lived_stages,
    stage,
    union_in_batches,
)
from plumbline.sources.findings_csv import write_findings
from plumbline.sources.tables import KeyedTable, SnapshotTable
from tests.building import (
    day,
    profile_deliveries_df,
    raw_findings_df,
    history,
    single_column_df,
    make_column_profile,
    table,
)
from tests.comparing import assert_rows


def _simulate_uncommitted_write(df, path: str) -> None:
    """Write data files without a _SUCCESS marker, as an interrupted job would."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)


def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path):
    first_df = single_column_df("n int", [1])
    second_df = single_column_df("n int", [2])
    snapshot_table = SnapshotTable(
        spark, str(tmp_path / "with blanks"), first_df.schema
    )
    assert not snapshot_table.exists() and snapshot_table.read().isEmpty()

    snapshot_table.replace(first_df)
    with pytest.raises(Exception, match="lost"):
        snapshot_table.replace(
            spark.range(9).select(F.raise_error("lost").cast("int").alias("n"))
        )
    _simulate_uncommitted_write(second_df, f"{snapshot_table.path}/00000007-full")
    assert_rows(snapshot_table.read(), first_df)
    assert snapshot_table.superseded() == []

    snapshot_table.replace(second_df)
    assert_rows(snapshot_table.read(), second_df)
    assert {"00000001", "00000007"} <= {
        Path(p).name.split("-")[0] for p in snapshot_table.superseded()
    }


def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)

    def make_df(*rows):
        return table("key string, n int", rows)

    keyed_table = KeyedTable(spark, str(tmp_path), make_df().schema, ["key"])
    keyed_table.upsert(make_df(("a", 1), ("b", 1), (None, 1)))
    keyed_table.upsert(
        make_df(("a", 0), (None, 2), ("c", None)), withdraw=F.col("n") == 0
    )
    assert_rows(keyed_table.read(), [("b", 1), (None, 2), ("c", None)])
    keyed_table.upsert(make_df(("a", 3)))
    assert_rows(keyed_table.read(), [("a", 3), ("b", 1), (None, 2), ("c", None)])
    assert len(keyed_table.superseded()) == 3


def test_history_reads_and_rewrites_only_affected_partitions(store):
    precise_timestamp = datetime(2025, 3, 9, 2, 30, 0, 47_290)
    store.history.merge(
        history(
            make_column_profile(1),
            make_column_profile(2),
            make_column_profile(2, "d"),
            make_column_profile(9, profiled_at=precise_timestamp),
        )
    )
    unaffected_files = store.history.read([day(1), precise_timestamp]).inputFiles()

    store.history.merge(history(make_column_profile(2, row_count=7)))
    assert store.history.runs() == [day(1), day(2), precise_timestamp]
    assert sorted(
        store.history.read([day(1), precise_timestamp]).inputFiles()
    ) == sorted(unaffected_files)
    assert_rows(
        store.history.newest(1, until=day(5)),
        history(make_column_profile(2, row_count=7), make_column_profile(2, "d")),
    )
    assert (
        len({Path(path).parent for path in store.history.newest(2).inputFiles()}) == 2
    )
    (superseded_path,) = store.history.superseded()
    assert Path(superseded_path).match("00000001-*/partition_label=2025-03-02T000000")


def test_timezone_aware_run_times_are_stored_in_utc(store):
    berlin_time = day(1, 13).replace(tzinfo=timezone(timedelta(hours=1)))
    stored_df = store.history.store_run(history(make_column_profile(1)), berlin_time)
    assert_rows(stored_df.select("profiled_at"), [(day(1, 12),)])


def test_merge_arrivals_keeps_latest_delivery_and_is_idempotent(spark, store):
    store.history.merge(
        history(
            make_column_profile(2, min_value=1.0), make_column_profile(2, "untouched")
        )
    )
    arrivals_df = profile_deliveries_df(
        make_column_profile(2, row_count=1, delivery_id=9, received_at=day(3)),
        make_column_profile(2, row_count=2, delivery_id=4, received_at=day(4)),
        *[make_column_profile(2, row_count=3, delivery_id=5, received_at=day(4))] * 2,
        make_column_profile(1, delivery_id=6, received_at=day(4)),
        *[make_column_profile(2, None, delivery_id=7, received_at=day(4))] * 2,
    )
    uncommitted_path = (
        f"{store.path('history')}/00000002-part/partition_label=2025-03-02T000000"
    )
    _simulate_uncommitted_write(
        history(make_column_profile(2, "half written")), uncommitted_path
    )

    expected_df = history(
        make_column_profile(1),
        make_column_profile(2, row_count=3),
        make_column_profile(2, "untouched"),
    )
    assert_rows(merge_arrivals(arrivals_df, store), expected_df)
    assert_rows(merge_arrivals(arrivals_df, store), expected_df)
    rejected_table = KeyedTable(
        spark, store.path("rejected_arrivals"), arrivals_df.schema, ["delivery_id"]
    )
    assert_rows(rejected_table.read().select("delivery_id"), [(7,)])


def test_stage_writes_to_scratch_dir_and_collects_metrics(spark, configure):
    staged = stage(spark.range(1000), top=F.max("id"))
    assert (staged.count, staged.metrics, staged.fits_broadcast) == (
        1000,
        {"top": 999},
        True,
    )
    assert all(get_scratch_dir(spark) in path for path in staged.rows.inputFiles())
    configure("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert not staged.fits_broadcast


def test_short_lived_stages_removes_only_data_staged_in_scope(spark):
    outer_staged = stage(spark.range(1))
    with short_lived_stages():
        inner_staged = stage(spark.range(1))
    assert outer_staged.folder.find("*") and not inner_staged.folder.find("*")


def test_union_in_batches_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr("plumbline.scratch.BRANCHES_PER_QUERY", 2)
    assert_rows(
        union_in_batches(spark.range(n, n + 1) for n in range(5)), spark.range(5)
    )


def test_write_findings_does_not_overwrite_unrelated_files(tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write_findings(raw_findings_df(), str(path))
    assert notes_path.read_text() == "keep me"


def test_scratch_dir_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("plumbline.scratch.SHARED_FOLDER_SETTING", "never.set")
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    assert Path(get_scratch_dir(spark)).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        get_scratch_dir(spark)
