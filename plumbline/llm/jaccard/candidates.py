"""Generate candidate groups of shingle sets, such that every similar pair shares a group.

A candidate group (the ``circle`` column) is a union of probed posting lists, keyed by the first set
in one of them. Near-duplicates share many lists, so they are compared about once instead of once
per list, and candidate pairs are never materialised as rows.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.common.documents import key_columns
from plumbline.llm.common.texts import make_text_udf
from plumbline.llm.jaccard.segments import (
    ALLOCATED_SCHEMA,
    SIGNATURES_SCHEMA,
    Similarity,
    allocate_probes,
    sign,
)
from plumbline.llm.jaccard.steps import coalesce_by_source_size
from plumbline.operators.joins import join_counted
from plumbline.scratch import Staged, stage, stage_result

# Target number of shingles in a block of sets that is compared in memory.
BLOCK_SHINGLES = 2**18

# A posting list is merged into the group of the probing set's longest list, unless that list is
# longer by more than this factor.
_MERGE_RATIO = 64


@dataclass(frozen=True)
class Candidates:
    # One row per distinct text: digest, set_id, size, copies and node (its smallest document key).
    sets: Staged
    # One row per group and set: set_id, weight, the probes flag, and the group's blocks and centre.
    members: DataFrame
    # The set_id, node and text of each set that belongs to a group.
    texts: DataFrame


def text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def document_node() -> Column:
    return F.struct(*key_columns()).alias("node")


def num_blocks(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES)


def find_candidates(
    docs: DataFrame, similarity: Similarity, block_rows: int
) -> Candidates:
    """Find candidate groups by indexing subsets and, where useful, one-deletion neighbourhoods.

    A neighbourhood costs one posting per shingle. It only benefits a set that would otherwise probe
    a posting list longer than a block, and the first pass already finds every candidate in that
    list. So only the sets in oversized (``crowded``) lists are reindexed with their neighbourhoods.
    """
    sets = _stage_distinct_sets(docs, similarity)
    members = stage_result(
        lambda: _build_candidate_groups(
            sets.rows, similarity, block_rows, deletions=False
        ),
        crowded=F.count_if("crowded"),
    )
    candidate_sets = members.rows.groupBy("set_id").agg(
        F.max("crowded").alias("crowded")
    )
    candidate_sets = candidate_sets.join(sets.rows.select("set_id", "node"), "set_id")
    texts = (
        docs.select(document_node(), "text")
        .join(candidate_sets, "node")
        .dropDuplicates(["node"])
    )
    texts = stage(texts).rows

    groups = members.rows.filter(~F.col("crowded"))
    if members.metrics["crowded"]:
        signatures = stage(
            texts.filter("crowded").select(
                "set_id", _compute_signatures(similarity, deletions=True)
            )
        )
        refined_groups = stage_result(
            lambda: _build_candidate_groups(
                signatures.rows, similarity, block_rows, deletions=True
            )
        )
        signatures.folder.remove()
        groups = groups.unionByName(refined_groups.rows)
    return Candidates(sets, groups.drop("crowded"), texts.drop("crowded"))


def _compute_signatures(similarity: Similarity, deletions: bool) -> Column:
    signature_udf = make_text_udf(
        partial(sign, similarity=similarity, deletions=deletions), SIGNATURES_SCHEMA
    )
    return F.inline(F.array(signature_udf("text")))


def _stage_distinct_sets(docs: DataFrame, similarity: Similarity) -> Staged:
    sets = (
        docs.select(
            text_digest(),
            document_node(),
            _compute_signatures(similarity, deletions=False),
        )
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("postings").alias("postings"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )
    return stage(sets, copies=F.sum("copies"))


def _build_candidate_groups(
    sets: DataFrame, similarity: Similarity, block_rows: int, deletions: bool
) -> DataFrame:
    """Assign the sets in every probed posting list to candidate groups."""
    postings = stage(_find_shared_postings(sets, similarity, deletions))
    should_merge = F.col("list.length") * _MERGE_RATIO >= F.col("longest.length")
    target_list = F.max(
        F.when(should_merge, F.greatest("longest", "list")).otherwise(F.col("list"))
    )
    is_oversized = target_list["length"] > block_rows
    probed_lists = (
        postings.rows.filter("probes")
        .groupBy("signature")
        .agg(
            F.max("list.length").alias("length"),
            F.xxhash64(target_list["head"], is_oversized, F.lit(deletions)).alias(
                "circle"
            ),
            is_oversized.alias("crowded"),
        )
    )
    probed_lists = stage(
        coalesce_by_source_size(probed_lists, postings), length=F.sum("length")
    )

    weight = F.least(
        F.greatest("size", F.lit(BLOCK_SHINGLES // block_rows)), F.lit(BLOCK_SHINGLES)
    )
    members = (
        join_counted(postings.rows, probed_lists, "signature", "length")
        .groupBy("circle", "crowded", "set_id", "typicality", weight.alias("weight"))
        .agg(F.max("probes").alias("probes"))
    )
    members = stage(coalesce_by_source_size(members, postings))

    group_stats = members.rows.groupBy("circle").agg(
        F.count("*").alias("members"),
        num_blocks(F.sum("weight")).alias("blocks"),
        F.max_by("set_id", "typicality").alias("centre"),
    )
    group_stats = stage(
        coalesce_by_source_size(group_stats, members), members=F.sum("members")
    )
    members_with_stats = join_counted(members.rows, group_stats, "circle", "members")
    return coalesce_by_source_size(
        members_with_stats.drop("members", "typicality"), members
    )


def _find_shared_postings(
    sets: DataFrame, similarity: Similarity, deletions: bool
) -> DataFrame:
    """Return postings whose ``list`` has multiple entries, and whether their set ``probes`` it."""
    postings = sets.select("set_id", F.inline("postings"))
    posting_lists = postings.groupBy("signature").agg(
        F.count("*").alias("length"), F.min("set_id").alias("head")
    )
    shared_lists = stage(
        posting_lists.filter(F.col("length") > 1), length=F.sum("length")
    )

    @F.arrow_udf(ALLOCATED_SCHEMA)
    def allocate_probes_udf(sizes: pa.Array, entries: pa.Array) -> pa.Array:
        return allocate_probes(sizes, entries, similarity, deletions)

    nonempty_subset_lists = F.filter("entries", lambda entry: ~entry["is_empty"])[
        "list"
    ]
    total_length = F.aggregate(
        nonempty_subset_lists["length"],
        F.lit(0.0),
        lambda total, length: total + length,
    )
    return (
        join_counted(postings, shared_lists, "signature", "length")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            F.collect_list(F.struct("signature", "unit", "length", "head")).alias(
                "entries"
            )
        )
        .join(sets.select("set_id", "size"), "set_id")
        # Wrap the UDF in a generator so that a filter on its result does not re-evaluate it.
        .withColumn(
            "entries", F.explode(F.array(allocate_probes_udf("size", "entries")))
        )
        .withColumns(
            {"longest": F.array_max(nonempty_subset_lists), "typicality": total_length}
        )
        .select("set_id", "size", "longest", "typicality", F.inline("entries"))
    )
