"""Tables partitioned by run, including the profile history."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions.times import naive_utc, timestamp_literal
from plumbline.operators.runs import Run, append_profile
from plumbline.schemas import PROFILE
from plumbline.scratch import stage
from plumbline.sources.tables import PartitionedTable


def _make_run_filter(runs: Iterable[datetime]) -> Callable[[str], bool]:
    run_times = set(map(naive_utc, runs))
    return lambda label: datetime.fromisoformat(label) in run_times


class RunTable:
    """A table with one partition per run.

    Runs are discovered by directory listing, so a read scans only the requested partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, run_column: str
    ):
        self._table = PartitionedTable(spark, path, schema)
        self._run_column = run_column

    def runs(self) -> list[datetime]:
        """Return the stored run timestamps, oldest first."""
        return sorted(map(datetime.fromisoformat, self._table.labels()))

    def read(self, runs: Iterable[datetime] | None = None) -> DataFrame:
        """Read the given runs, or all runs by default."""
        return (
            self._table.read()
            if runs is None
            else self._table.read(_make_run_filter(runs))
        )

    def as_sql(self, runs: Iterable[datetime]) -> str:
        """Return a session-independent SQL query for the current snapshot of the given runs."""
        return self._table.as_sql(_make_run_filter(runs))

    def newest(self, count: int, until: datetime = datetime.max) -> DataFrame:
        """Read the latest ``count`` runs at or before ``until``."""
        return self.read(
            [run for run in self.runs() if run <= naive_utc(until)][-count:]
        )

    def superseded(self) -> list[str]:
        """Return the obsolete directories of runs that have been rewritten."""
        return self._table.superseded()

    def replace_runs(self, df: DataFrame) -> list[datetime]:
        """Atomically overwrite every run present in ``df`` and return their timestamps."""
        partition_label = F.translate(F.col(self._run_column).cast("string"), " :", "T")
        # Unlike repartition, rebalance splits a large run over as many tasks as it needs.
        rebalanced_df = df.hint("rebalance", self._run_column)
        labels = self._table.replace_partitions(rebalanced_df, partition_label)
        return sorted(map(datetime.fromisoformat, labels))


class ProfileHistory(RunTable):
    """The table of stored profiles. A merge rewrites only the affected runs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = PROFILE,
        on_write: Callable[[], None] = lambda: None,
    ):
        super().__init__(spark, path, schema, run_column="profiled_at")
        self._on_write = on_write

    def run_and_baseline(self, profiled_at: datetime) -> tuple[Run, Run]:
        """Return the run at ``profiled_at`` (empty if it found no tables) and the previous run."""
        run_time = naive_utc(profiled_at)
        baseline = [run for run in self.runs() if run < run_time][-1:]
        return Run(run_time, self.read([run_time])), Run(
            max(baseline, default=None), self.read(baseline)
        )

    def replace_runs(self, df: DataFrame) -> list[datetime]:
        replaced_runs = super().replace_runs(df)
        self._on_write()
        return replaced_runs

    def store_run(self, profile_df: DataFrame, profiled_at: datetime) -> DataFrame:
        """Upsert a profile under the given run timestamp and return the written rows."""
        run_df = profile_df.withColumn("profiled_at", timestamp_literal(profiled_at))
        if naive_utc(profiled_at) in self.runs():
            return self._merge_with_stored(run_df)
        return self.read(self.replace_runs(run_df))

    def merge(self, df: DataFrame) -> DataFrame:
        """Upsert rows from any runs by table, column and run timestamp; return the written rows."""
        if self._table.exists():
            return self._merge_with_stored(df)
        return self.read(self.replace_runs(df))

    def _merge_with_stored(self, df: DataFrame) -> DataFrame:
        staged = stage(
            df.select(self._table.schema.names), runs=F.collect_set("profiled_at")
        )
        self.replace_runs(
            append_profile(self.read(staged.metrics["runs"]), staged.rows)
        )
        return staged.rows
