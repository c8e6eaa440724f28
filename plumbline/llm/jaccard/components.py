"""Connected components by hooking and contraction.

Each node hooks onto its smallest neighbour, the trees are flattened by pointer doubling, and each
tree is contracted to one node for the next iteration. The node count at least halves every two
iterations. Every iteration is staged in the shared folder, and a high-degree node is split like any
other hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.frames import union_all
from plumbline.llm.jaccard.steps import coalesce_by_source_size
from plumbline.operators.joins import lookup
from plumbline.scratch import Staged, stage, stage_result


def connected_components(edges: DataFrame) -> Staged:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each input row is an undirected edge between ``node`` and ``other``.
    """
    edges = stage(_orient_edges(edges))
    forests = []
    while edges.count or not forests:
        parents = coalesce_by_source_size(
            edges.rows.groupBy("node").agg(F.min("other").alias("root")), edges
        )
        forests.append(roots := _compress_paths(parents))
        contracted = replace_with_root(
            replace_with_root(edges.rows, roots, "node"), roots, "other"
        )
        previous_edges = edges
        edges = stage(coalesce_by_source_size(_orient_edges(contracted), edges))
        previous_edges.folder.remove()
    return (
        forests[0]
        if len(forests) == 1
        else _compress_paths(union_all(f.rows for f in forests))
    )


def replace_with_root(df: DataFrame, roots: Staged, name: str) -> DataFrame:
    """Replace each node in column ``name`` with its root."""
    root_lookup = roots.rows.select(
        F.col("node").alias(name), F.col("root").alias("_root")
    )
    joined = lookup(df, roots.reduced_to(root_lookup), name)
    return joined.withColumn(name, F.coalesce("_root", name)).drop("_root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints)


def _compress_paths(parents: DataFrame) -> Staged:
    forest = stage(parents)
    while True:
        pointers = forest.rows.select("node", "root", F.col("root").alias("parent"))
        compressed = stage_result(
            lambda: coalesce_by_source_size(
                replace_with_root(pointers, forest, "root"), forest
            ),
            moved=F.count_if(F.col("root") != F.col("parent")),
        )
        forest.folder.remove()
        forest = compressed.reduced_to(compressed.rows.select("node", "root"))
        if not compressed.metrics["moved"]:
            return forest
