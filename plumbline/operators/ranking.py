"""Global sorting and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.frames import create_local_df
from plumbline.scratch import Staged, stage

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_INDEX_BITS = 33


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, breaking ties by input partition to avoid skew from duplicate rows."""
    sort_keys = [*order_by, "_source"]
    salted_df = df.withColumn("_source", F.spark_partition_id())
    return (
        salted_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_source")
    )


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str) -> Staged:
    """Add a column of consecutive row numbers, starting at 1, in the given sort order.

    Sorted rows are staged with their index within each partition. One row count per partition is
    then collected to compute the global offsets.
    """
    local_index = F.monotonically_increasing_id().bitwiseAND(2**_INDEX_BITS - 1)
    position_columns = {"_slice": F.spark_partition_id(), name: local_index}
    staged = stage(sort_rows(df, order_by).withColumns(position_columns))
    partition_sizes = dict(sorted(staged.rows.groupBy("_slice").count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=1), strict=False
    )
    offsets_df = create_local_df(df.sparkSession, offsets, "_slice int, _start bigint")
    return staged.reduced_to(
        staged.rows.join(F.broadcast(offsets_df), "_slice")
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_slice", "_start")
    )
