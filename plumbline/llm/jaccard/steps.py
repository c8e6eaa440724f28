"""Partition sizing for the later join steps, which process far fewer candidates than documents."""

from pyspark.sql import DataFrame

from plumbline.scratch import Staged

_ROWS_PER_TASK = 100_000


def coalesce_by_source_size(df: DataFrame, source: Staged) -> DataFrame:
    """Coalesce ``df`` based on its staged source's row count, to limit tasks and output files."""
    return df.coalesce(source.count // _ROWS_PER_TASK + 1)
