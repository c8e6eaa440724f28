"""Start and manage the Structured Streaming queries for a streaming check."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plumbline.scratch import short_lived_stages
from plumbline.sources.tables import KeyedTable, SnapshotTable

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State with one row per ID outgrows the heap. Unless the session overrides these settings, use
# RocksDB to keep state on disk and changelog checkpointing to upload only the changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark config is session-wide, so only one query at a time may override it during startup.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Monitor:
    """A handle to a check's streaming queries, with a reader for the results written so far."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(5)]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamRunner:
    """Run a check's streaming queries, writing results and checkpoints under ``folder``.

    With a trigger ``interval`` such as ``"5 minutes"``, queries run until stopped. Without one,
    they process the available data and terminate. In both cases, restarting with the same folder
    resumes from the checkpoint. The number of ``state_partitions`` is fixed on the first run and
    defaults to the session's shuffle partition count.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
        large_state: bool = False,
    ) -> StreamingQuery:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stages():
                process_batch(batch_df, batch_id)

        spark, settings = stream_df.sparkSession, {}
        if large_state:
            settings = {
                key: spark.conf.get(key, value)
                for key, value in _ROCKSDB_STATE_SETTINGS.items()
            }
        if self.state_partitions:
            settings[SHUFFLE_PARTITIONS] = str(self.state_partitions)
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_with_cleanup
        )
        with _QUERY_START_LOCK, _override_conf(spark, settings):
            return self._start(name, writer)

    def append(self, name: str, df: DataFrame) -> Monitor:
        """Append to a Parquet table. The file sink's metadata log ensures exactly-once writes."""
        path = self.path(name)
        query = self._start(name, df.writeStream.format("parquet").option("path", path))
        return Monitor(
            [query], lambda: df.sparkSession.read.schema(df.schema).parquet(path)
        )

    def upsert(
        self, name: str, agg_df: DataFrame, key: list[str], large_state: bool
    ) -> Monitor:
        """Upsert the aggregate rows updated by each micro-batch."""
        table = KeyedTable(agg_df.sparkSession, self.path(name), agg_df.schema, key)
        query = self.for_each_batch(
            name,
            agg_df,
            "update",
            lambda batch_df, _: table.upsert(batch_df),
            large_state,
        )
        return Monitor([query], table.read)

    def replace(
        self, name: str, agg_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> Monitor:
        """Apply ``transform`` to the full aggregate and overwrite the table on each micro-batch.

        Intended for small aggregates.
        """
        table = SnapshotTable(
            agg_df.sparkSession, self.path(name), transform(agg_df).schema
        )
        query = self.for_each_batch(
            name,
            agg_df,
            "complete",
            lambda batch_df, _: table.replace(transform(batch_df)),
        )
        return Monitor([query], table.read)

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.path(f"progress/{name}")
        )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A streaming query copies it at startup."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
