"""Lookup joins that handle data skew by broadcasting or salting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.scratch import Staged, get_shuffle_partitions, stage

# Hot keys are split into salt buckets sized at a quarter of the average rows per task, with this
# many rows as the minimum.
ROWS_PER_PART = 20_000
PARTS_PER_TASK = 4

_WAYS = "_lookup_ways"
_SALT = "_lookup_salt"
_ROWS = "_lookup_rows"


def lookup(
    rows: DataFrame, lookup_table: Staged, key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Left-join ``rows`` to a lookup table that has at most one row per ``key``.

    The lookup table is broadcast if it is small enough. Otherwise the keys are counted first, and
    each hot key is salted across as many tasks as it needs, with its matching row replicated to
    each. Null keys are salted too. ``keys`` is an optional cheaper source for the join key column
    of ``rows``.
    """
    if lookup_table.fits_broadcast:
        return rows.join(F.broadcast(lookup_table.rows), key, "left")
    counts_df = (
        (rows if keys is None else keys).groupBy(key).agg(F.count(key).alias(_ROWS))
    )
    frequent_keys = stage(
        counts_df.filter(F.col(_ROWS) > ROWS_PER_PART), **{_ROWS: F.sum(_ROWS)}
    )
    return _salted_join(
        rows, lookup_table.rows, key, _find_hot_keys(frequent_keys, key, _ROWS), "left"
    )


def join_counted(
    rows: DataFrame, aggregated: Staged, key: str, count: str
) -> DataFrame:
    """Inner-join ``rows`` to their per-key aggregate, salting hot keys as ``lookup`` does.

    ``count`` names both the column of ``aggregated`` that holds each key's row count and the
    metric that holds their sum, so nothing has to be recounted.
    """
    if aggregated.fits_broadcast:
        return rows.join(F.broadcast(aggregated.rows), key)
    return _salted_join(
        rows, aggregated.rows, key, _find_hot_keys(aggregated, key, count), "inner"
    )


def _find_hot_keys(key_counts: Staged, key: str, count: str) -> DataFrame:
    """Return the keys that exceed one salt bucket, with the number of buckets each needs.

    There are fewer hot keys than buckets, so the result is safe to broadcast.
    """
    total_buckets = PARTS_PER_TASK * get_shuffle_partitions(
        key_counts.rows.sparkSession
    )
    rows_per_bucket = max(
        ROWS_PER_PART, (key_counts.metrics[count] or 0) // total_buckets
    )
    num_salts = F.ceil(F.col(count) / rows_per_bucket).alias(_WAYS)
    return F.broadcast(
        key_counts.rows.filter(F.col(count) > rows_per_bucket).select(key, num_salts)
    )


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot: DataFrame, how: str
) -> DataFrame:
    num_salts = F.coalesce(_WAYS, F.lit(1))
    # Salting by input partition splits even identical rows and is stable across task retries.
    partition_id = F.spark_partition_id()
    salt = F.when(F.isnull(key), partition_id).otherwise(
        F.pmod(partition_id, num_salts)
    )
    salted_df = rows.join(hot, key, "left").withColumn(_SALT, salt).drop(_WAYS)
    replicated_df = lookup_df.join(hot, key, "left")
    replicated_df = replicated_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop(_WAYS)
    return salted_df.join(replicated_df, [key, _SALT], how).drop(_SALT)
