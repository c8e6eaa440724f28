"""Find clusters and pairs of near-duplicate documents by word-shingle similarity.

A document's shingle set holds the distinct n-grams of ``words`` words in its full text, with A to Z
lowercased and words split on ASCII whitespace. A text with fewer words is a single shingle. A null
text or one without words has an empty set and matches nothing. Two documents are linked when the
Jaccard index of their sets is at least ``threshold``. The comparison uses integer arithmetic so
that a pair exactly at the threshold is linked.

Ids may be null or duplicated: such rows are distinguished by their text, and null ids sort last.
Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
``block_rows`` limits how many sets are compared in memory at once and does not affect results.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.common.documents import NULL_ID_SENTINEL, unique_column_name
from plumbline.llm.jaccard.candidates import (
    Candidates,
    num_blocks,
    document_node,
    find_candidates,
    text_digest,
)
from plumbline.llm.jaccard.components import connected_components, replace_with_root
from plumbline.llm.jaccard.segments import Similarity
from plumbline.llm.jaccard.steps import coalesce_by_source_size
from plumbline.llm.jaccard.verification import verify
from plumbline.operators.joins import join_counted, lookup
from plumbline.scratch import Staged, short_lived_shuffles, stage, stage_result


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, block_rows: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's min id)."""
    clusters = _compute_clusters(docs, _make_similarity(words, threshold), block_rows)
    return _join_to_documents(docs, clusters).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, _node_doc_id("node"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, block_rows: int = 256
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, and all rows without words."""
    clusters = _compute_clusters(docs, _make_similarity(words, threshold), block_rows)
    node_col = unique_column_name(docs, "node")
    row_number_col = unique_column_name(docs, "copy")
    representatives = clusters.rows.filter("is_first AND size > 0").select(
        F.col("node").alias(node_col)
    )
    deduplicated = (
        docs.withColumn(node_col, document_node())
        .join(representatives, node_col, "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(node_col).orderBy(node_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(node_col, row_number_col)
    )
    if not clusters.metrics["wordless"]:
        return deduplicated
    return deduplicated.union(
        docs.filter(F.isnull("text") | ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, block_rows: int = 256
) -> DataFrame:
    """Return every similar pair of distinct texts as ``doc_id`` and ``other_id``.

    Each text is identified by its smallest id. Unlike the clustering output, the result grows
    quadratically with the size of a near-duplicate group.
    """
    similarity = _make_similarity(words, threshold)

    def build_pairs() -> DataFrame:
        links = _find_all_links(
            find_candidates(docs, similarity, block_rows), similarity
        )
        return links.select(
            _node_doc_id("node").alias("doc_id"),
            _node_doc_id("other").alias("other_id"),
        )

    with short_lived_shuffles(docs.sparkSession):
        return stage_result(build_pairs).rows


def count_links(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, block_rows: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` (the number of similar rows) and ``first_copy``.

    ``first_copy`` is the id that ``find_similar_pairs`` uses for the row's text. Counting costs as
    much as computing all the pairs.
    """
    similarity = _make_similarity(words, threshold)

    def build_link_counts() -> DataFrame:
        candidates = find_candidates(docs, similarity, block_rows)
        sets = candidates.sets.rows.drop("postings")
        links = stage(_find_all_links(candidates, similarity)).rows
        copy_counts = candidates.sets.reduced_to(
            sets.selectExpr("node AS other", "copies")
        )
        symmetric_links = lookup(
            links.union(links.select("other", "node")), copy_counts, "other"
        )
        neighbor_counts = symmetric_links.groupBy("node").agg(
            F.sum("copies").alias("linked")
        )
        n_links = F.expr("if(size > 0, copies - 1 + ifnull(linked, 0), 0)")
        return sets.join(neighbor_counts, "node", "left").withColumn("n_links", n_links)

    with short_lived_shuffles(docs.sparkSession):
        link_counts = stage_result(build_link_counts, copies=F.sum("copies"))
    return _join_to_documents(docs, link_counts).select(
        "doc_id", "n_links", _node_doc_id("node").alias("first_copy")
    )


def _join_to_documents(docs: DataFrame, text_results: Staged) -> DataFrame:
    """Join the per-text results to each ``doc_id`` on the text digest."""
    return join_counted(
        docs.select("doc_id", text_digest()), text_results, "digest", "copies"
    )


def _find_all_links(found: Candidates, similarity: Similarity) -> DataFrame:
    tiles = _build_cross_component_tiles(
        found.members.withColumn("component", F.col("set_id"))
    )
    return (
        verify(tiles.rows, found.texts, similarity, forest=False)
        .filter(F.col("node") != F.col("other"))
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )


def _make_similarity(words: int, threshold: float) -> Similarity:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    return Similarity(words, Fraction(threshold).limit_denominator(10**6))


def _node_doc_id(node: str) -> Column:
    return F.nullif(F.col(f"{node}.doc"), F.lit(NULL_ID_SENTINEL))


def _compute_clusters(
    docs: DataFrame, similarity: Similarity, block_rows: int
) -> Staged:
    """Return each distinct text's cluster root (``node``) and whether the text is that root."""

    def assign_clusters() -> DataFrame:
        candidates = find_candidates(docs, similarity, block_rows)
        sets = candidates.sets.rows.selectExpr(
            "digest", "size", "copies", "node", "node AS own"
        )
        clustered = coalesce_by_source_size(
            replace_with_root(
                sets, _find_component_roots(candidates, similarity), "node"
            ),
            candidates.sets,
        )
        return clustered.withColumn("is_first", F.col("own") == F.col("node")).drop(
            "own"
        )

    empty_set_count = F.count_if(F.col("size") == 0)
    with short_lived_shuffles(docs.sparkSession):
        return stage_result(
            assign_clusters, copies=F.sum("copies"), wordless=empty_set_count
        )


def _find_component_roots(found: Candidates, similarity: Similarity) -> Staged:
    """Find the component roots of the candidates in two passes.

    The first verifies each block together with its group's centre, and the second compares what is
    still disconnected. This keeps the running time linear in the size of a near-duplicate group.
    """
    blocks = found.members.withColumn("row", F.lit(0)).withColumn(
        "column",
        _explode_block_ids("blocks", everywhere=F.col("set_id") == F.col("centre")),
    )
    roots = connected_components(verify(blocks, found.texts, similarity, forest=True))

    nodes = found.texts.select("set_id", F.col("node").alias("component"))
    multi_block_members = stage(
        found.members.filter(F.col("blocks") > 1).join(nodes, "set_id")
    )
    if not multi_block_members.count:
        return roots
    tiles = _build_cross_component_tiles(
        replace_with_root(multi_block_members.rows, roots, "component")
    )
    if not tiles.count:
        return roots
    links = verify(tiles.rows, found.texts, similarity, forest=True)
    return connected_components(links.union(roots.rows.select("node", "root")))


def _build_cross_component_tiles(members: DataFrame) -> Staged:
    """Build tiles covering each pair in a group where one set probes and ``component`` differs.

    Each such pair has a member that probes, and a member outside the group's largest component.
    Whichever kind has less total weight forms the rows of a grid, and the whole group its columns.
    """
    component_stats = members.groupBy("circle", "component").agg(
        F.count("*").alias("members"),
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("probes").cast("int")).alias("probing"),
    )
    outside_weight = F.sum("weight") - F.max("weight")
    probe_weight = F.sum("probing")
    grids = component_stats.groupBy("circle").agg(
        F.sum("members").alias("members"),
        F.when(outside_weight < probe_weight, F.max_by("component", "weight")).alias(
            "largest"
        ),
        num_blocks(F.least(outside_weight, probe_weight)).alias("rows"),
    )
    grids = stage(grids.filter(F.col("rows") > 0), members=F.sum("members"))
    is_row_member = F.coalesce(F.col("component") != F.col("largest"), F.col("probes"))
    return stage(
        join_counted(members, grids, "circle", "members")
        .withColumn(
            "seeks", F.explode(F.array_distinct(F.array(F.lit(False), is_row_member)))
        )
        .withColumn("row", _explode_block_ids("rows", everywhere=~F.col("seeks")))
        .withColumn("column", _explode_block_ids("blocks", everywhere=F.col("seeks")))
        .select("circle", "row", "column", "set_id")
    )


def _explode_block_ids(count: str, everywhere: Column) -> Column:
    """Emit the set's hash-assigned block id, or all ``count`` ids if ``everywhere`` is true."""
    assigned_block = F.array(F.pmod(F.xxhash64("set_id"), F.col(count)))
    return F.explode(
        F.when(everywhere, F.sequence(F.lit(0), F.col(count) - 1)).otherwise(
            assigned_block
        )
    )
