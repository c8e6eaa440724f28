"""Staging of intermediate results in storage shared by all executors.

A materialized table survives executor loss, truncates the lineage of an iterative job, and has a
known size that can be used to choose a join strategy.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cache
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plumbline.folders import TemporaryFolder
from plumbline.frames import union_all

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Data can be far smaller on disk than in memory, so the row count is capped as well.
MAX_BROADCAST_ROWS = 2_000_000

# Union branches run in parallel, but a query plan with thousands of them would be too large.
BRANCHES_PER_QUERY = 48

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="plumbline-")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory, which must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _get_local_scratch_dir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/plumbline/{prefix}-{uuid.uuid4().hex}"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** " kmgtp".index(unit or " ")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: TemporaryFolder

    @property
    def fits_broadcast(self) -> bool:
        threshold = get_broadcast_threshold(self.rows.sparkSession)
        return (
            self.count <= MAX_BROADCAST_ROWS
            and self.folder.size_in_bytes() <= threshold
        )

    def reduced_to(self, rows: DataFrame) -> "Staged":
        """Wrap a projection, filter or aggregate of this data, keeping its size as an upper bound."""
        return replace(self, rows=rows)


def stage(rows: DataFrame, **metrics: Column) -> Staged:
    """Materialize ``rows`` to Parquet, computing the given aggregate metrics in the same pass."""
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, new_scratch_path(spark, "stage"))
    _scoped_temp_folders.get([]).append(folder)
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    observed_df = rows.observe(
        observation, F.count(F.lit(1)).alias("staged_rows"), *metric_exprs
    )
    observed_df.write.mode("append").parquet(folder.path)
    metric_values = dict(observation.get)
    return Staged(
        rows=spark.read.schema(rows.schema).parquet(folder.path),
        count=metric_values.pop("staged_rows"),
        metrics=metric_values,
        folder=folder,
    )


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete data staged in this context on exit, so streams do not fill the scratch directory."""
    folders = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def stage_result(compute: Callable[[], DataFrame], **metrics: Column) -> Staged:
    """Stage the DataFrame that ``compute`` returns and delete any intermediate data it staged."""
    outer_folders = _scoped_temp_folders.get([])
    with short_lived_stages():
        result = stage(compute(), **metrics)
        outer_folders.append(_scoped_temp_folders.get().pop())
    return result


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends instead of at garbage collection.

    Peak disk usage of a multi-step job is then that of its largest step, not the sum of all steps.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def union_in_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union small per-table results, staging them in batches to limit the query plan size."""
    dfs = list(dfs)
    while len(dfs) > BRANCHES_PER_QUERY:
        dfs = [
            stage(union_all(batch)).rows for batch in batched(dfs, BRANCHES_PER_QUERY)
        ]
    return union_all(dfs)
