"""Distributed top-k search: run every query block against every shard and merge the results."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.values import make_struct
from plumbline.llm.search.max_score import IndexShard
from plumbline.scratch import Staged, get_shuffle_partitions, stage

_TILE = ["shard", "block"]


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantise a dense vector to sparse terms with weight ``floor(scale * x)``, dropping zeros.

    The result is null if the vector is null or contains a null, NaN or infinite component.
    """
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    terms = F.transform(
        doubles, lambda x, i: make_struct(term=i, weight=F.floor(x * scale))
    )
    return F.when(all_finite, F.filter(terms, lambda entry: entry["weight"] != 0))


def search_top_k(
    collection: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own: bool = False,
    shard_postings: int = 2**19,
    block_postings: int = 2**21,
) -> DataFrame:
    """Return the exact top ``k`` per query: ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs have an integer ``id`` and a ``terms`` array of integer ``term`` and ``weight``
    pairs, such as hashed words with impact scores or a quantised vector. The score is the inner
    product, so a row that shares no term with a query scores 0 and is still ranked. Ties are broken
    by ascending id. ``exclude_own`` excludes the row with the same id as the query.

    ``shard_postings`` limits the collection data per task, and ``block_postings`` limits the query
    data, including ``k`` results per query. Neither affects the output. The collection is shuffled
    once per query block, so blocks should be as large as task memory allows.

    Rows with a null id or null terms are ignored, as are null entries. Weights of duplicate terms
    are summed. Rows are deduplicated by id, keeping the lexicographically greatest terms. Other
    columns are ignored. A query returns fewer than ``k`` rows only if no more are available, and
    empty input returns an empty DataFrame. Weights whose products could overflow 64 bits raise an
    error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    staged_collection = _stage_sparse_vectors(collection)
    staged_queries = _stage_sparse_vectors(queries)
    num_shards = _parts(staged_collection, shard_postings, extra=1)
    num_blocks = _parts(staged_queries, block_postings, extra=k)
    num_partitions = min(
        2 * num_shards * num_blocks, get_shuffle_partitions(collection.sparkSession)
    )

    def group_by_tile(
        vectors: Staged,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            vectors.rows.withColumn(
                bucket_col, F.pmod(F.hash("id"), F.lit(num_buckets))
            )
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            .repartition(num_partitions, *_TILE)
            .groupBy(*_TILE)
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard.sort_by("id"), block, k, exclude_own)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        group_by_tile(staged_collection, "shard", num_shards, "block", num_blocks)
        .cogroup(
            group_by_tile(staged_queries, "block", num_blocks, "shard", num_shards)
        )
        .applyInArrow(search, "query_id bigint, id bigint, score bigint")
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )


def _stage_sparse_vectors(df: DataFrame) -> Staged:
    """Stage one row per ``id`` with parallel ``terms`` and ``weights`` arrays.

    Parallel arrays produce less shuffle data than an array of structs.
    """

    def to_pair(entry: Column) -> Column:
        term = entry["term"].cast("bigint")
        weight = entry["weight"].cast("bigint")
        return F.when(F.isnotnull(term) & (weight != 0), F.array(term, weight))

    def deinterleave(offset: int) -> Column:
        return F.filter("entries", lambda _, i: i % 2 == offset)

    entries = F.flatten(F.array_compact(F.transform("terms", to_pair)))
    vectors = (
        df.filter(F.isnotnull("id") & F.isnotnull("terms"))
        .groupBy(F.col("id").cast("bigint").alias("id"))
        .agg(F.max(entries).alias("entries"))
        .select("id", deinterleave(0).alias("terms"), deinterleave(1).alias("weights"))
    )
    return stage(vectors, postings=F.sum(F.size("terms")))


def _parts(vectors: Staged, postings: int, extra: int) -> int:
    """Count the partitions needed at ``postings`` entries each, adding ``extra`` per vector."""
    total = (vectors.metrics["postings"] or 0) + extra * vectors.count
    return max(math.ceil(total / postings), 1)


def _postings(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    """Flatten sparse vectors into parallel arrays of row indices, terms and weights."""
    terms = vectors["terms"].combine_chunks()
    weights = vectors["weights"].combine_chunks()
    columns = terms.value_parent_indices(), terms.flatten(), weights.flatten()
    return tuple(column.to_numpy() for column in columns)


def _search_tile(
    shard: pa.Table, block: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(shard) and len(block):
        rows, terms, weights = _postings(shard)
        query_rows, query_terms, query_weights = _postings(block)
        max_l1_norm = np.bincount(query_rows, np.abs(query_weights.astype(float))).max(
            initial=0
        )
        index = IndexShard(len(shard), rows, terms, weights, max_l1_norm)
        ids = shard["id"].to_numpy()
        bounds = np.searchsorted(query_rows, np.arange(len(block) + 1))
        for query_id, start, end in zip(
            block["id"].to_numpy(), bounds, bounds[1:], strict=False
        ):
            top_rows, scores = index.search(
                query_terms[start:end], query_weights[start:end], k + exclude_own
            )
            hits = np.array(
                [
                    np.full(len(top_rows), query_id),
                    ids[top_rows],
                    scores.astype(np.int64),
                ]
            )
            results.append(hits[:, hits[1] != query_id] if exclude_own else hits)
    return pa.table(list(np.hstack(results).copy()), names=["query_id", "id", "score"])
