"""Deterministic row sampling that is stable across task retries."""

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample each row with probability ``fraction``.

    The same Parquet files produce the same sample regardless of cluster size or table location.
    Samples from other sources are reproducible as long as the partitioning is unchanged.
    """
    row_hash = _row_hash(df, seed)
    if row_hash is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return df.filter(row_hash / 2.0**64 + 0.5 < fraction)


def _row_hash(df: DataFrame, seed: int) -> Column | None:
    """Hash each row's relative file path and row index; return None if not a direct Parquet scan.

    Spark also exposes file metadata after a join or ``distinct``, but it no longer uniquely
    identifies a row there.
    """
    query_execution = df._jdf.queryExecution()
    plan_node = query_execution.optimizedPlan()
    while plan_node.nodeName() in ("Project", "Filter"):
        plan_node = plan_node.child()
    if plan_node.nodeName() != "LogicalRelation":
        return None
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return None
    relative_path = _relative_file_path(
        metadata["file_path"], query_execution.analyzed().collectLeaves().head()
    )
    return F.xxhash64(relative_path, metadata["row_index"], F.lit(seed))


def _relative_file_path(file_path: Column, plan_node) -> Column:
    """Return the file path relative to the table root.

    The file name alone is not unique across partition directories.
    """
    roots = plan_node.relation().location().rootPaths()
    root = posixpath.commonpath(
        [roots.apply(i).toUri().getRawPath() for i in range(roots.size())]
    )
    root_position = F.instr(file_path, root)
    return F.when(
        root_position > 0, F.substr(file_path, root_position + len(root))
    ).otherwise(file_path)
