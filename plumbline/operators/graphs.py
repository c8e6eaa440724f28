"""Graph traversal to any depth using pointer jumping.

Following one edge per job would take as many jobs as the longest path has edges. Instead, each
iteration points every node at its target's target, so the number of iterations is logarithmic in
the path length. The state is bounded by one row per node and edge. Each iteration stages it in the
shared folder, which truncates the lineage and survives executor loss.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.frames import explode_non_null_structs
from plumbline.operators.joins import lookup
from plumbline.scratch import Staged, stage

# Distances along a cycle double indefinitely. Cap them so that adding two cannot overflow a long.
_ENDLESS = 2**61

_DistanceAgg = Literal["min", "max"]


def resolve_parent_chains(parents: DataFrame) -> DataFrame:
    """Resolve the ancestor chain of each ``node``, given its single ``parent`` (null for a root).

    The ``outcome`` is ``rooted``, ``orphaned`` or ``loop``. The ``end`` is respectively the root,
    the missing parent, or the smallest node in the cycle; ``depth`` counts edges to the first two.
    """
    state = stage(
        parents.selectExpr(
            "node",
            "if(parent IS NULL, 'rooted', NULL) AS outcome",
            "ifnull(parent, node) AS reached",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "node AS least_passed",
            "if(parent IS NULL, node, NULL) AS least_ahead",
            "parent IS NOT NULL AS changed",
        ),
        changed=F.count_if("changed"),
    )
    # Once an iteration resolves no chain, all remaining chains lead into cycles. Once doubling the
    # lookahead no longer changes the smallest node ahead, that node is the smallest in the cycle.
    while state.metrics["changed"]:
        previous_state = state
        state = stage(_pointer_jump(state), changed=F.count_if("changed"))
        previous_state.folder.remove()

    return state.rows.selectExpr(
        "node",
        "ifnull(outcome, 'loop') AS outcome",
        "if(outcome IS NULL, least_ahead, reached) AS end",
        "if(outcome IS NULL, NULL, depth) AS depth",
    )


def _pointer_jump(state: Staged) -> DataFrame:
    """Extend each unresolved chain with the chain of the node it has reached."""
    ahead_expr = "struct(outcome, reached, depth, least_passed) AS ahead"
    targets_df = state.rows.selectExpr(ahead_expr, "node").withColumnRenamed(
        "node", "reached"
    )
    outcome_expr = "if(ahead IS NULL, 'orphaned', ahead.outcome)"
    joined_df = lookup(
        state.rows.filter("outcome IS NULL"), state.reduced_to(targets_df), "reached"
    )
    advanced_df = joined_df.selectExpr(
        "node",
        f"{outcome_expr} AS outcome",
        "ifnull(ahead.reached, reached) AS reached",
        "depth + ifnull(ahead.depth, 0) AS depth",
        "least(least_passed, ahead.least_passed) AS least_passed",
        "ahead.least_passed AS least_ahead",
        f"{outcome_expr} IS NOT NULL OR least_ahead IS DISTINCT FROM ahead.least_passed AS changed",
    )
    resolved_df = state.rows.filter("outcome IS NOT NULL").withColumn(
        "changed", F.lit(False)
    )
    return resolved_df.unionByName(advanced_df)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each node that can reach a source, with its nearest source and distance in edges.

    ``edges`` are directed from ``node`` to ``target``; ``sources`` has a ``node`` column. Ties are
    broken by the smallest source.
    """
    paths = _keep_best_paths(_init_paths(edges, sources), "min")
    # A path containing a cycle is never the shortest, and would block other paths from advancing.
    acyclic_filter = (
        f"target IS DISTINCT FROM node AND distance <= {paths.metrics['open']}"
    )
    while paths.metrics["improved"]:
        paths = _extend_paths(
            paths.reduced_to(paths.rows.filter(acyclic_filter)), "min"
        )
    return paths.rows.filter("target IS NULL").select("node", "distance", "source")


def find_longest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the longest path ``distance`` for each node whose paths all end at a source.

    Every target must be a source or have outgoing edges, and sources must have none. Nodes that
    reach a cycle are excluded: once an iteration completes no path, the open ones never complete.
    """
    paths = _keep_best_paths(_init_paths(edges, sources), "max")
    previous_open_count = None
    while paths.metrics["open"] not in (0, previous_open_count):
        previous_open_count = paths.metrics["open"]
        paths = _extend_paths(paths, "max")
    return (
        paths.rows.groupBy("node")
        .agg(F.max("distance").alias("distance"), F.count("target").alias("open"))
        .filter("open = 0")
        .drop("open")
    )


def _init_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Build the initial paths. Open paths end at a ``target``, completed paths at a ``source``."""
    open_df = edges.selectExpr("node", "target", "1L AS distance", "false AS is_new")
    completed_df = sources.selectExpr(
        "node", "node AS source", "0L AS distance", "true AS is_new"
    )
    return open_df.unionByName(completed_df, allowMissingColumns=True)


def _keep_best_paths(paths: DataFrame, distance_agg: _DistanceAgg) -> Staged:
    """Stage each node's best completed path and its best open path to each target."""
    best_path = F.expr(f"{distance_agg}(struct(distance, source, is_new)) AS winner")
    best_paths_df = (
        paths.groupBy("node", "target")
        .agg(best_path)
        .select("node", "target", "winner.*")
    )
    return stage(best_paths_df, open=F.count("target"), improved=F.count_if("is_new"))


def _extend_paths(paths: Staged, distance_agg: _DistanceAgg) -> Staged:
    """Extend each open path using the paths of its target.

    A completed path from the target yields one for the node. The open path is dropped if the
    target has no open path, advanced if it has one, and left unchanged if it has several, which
    prevents fan-out.
    """
    node_summary_df = paths.rows.groupBy("node").agg(
        F.expr(
            f"{distance_agg}(if(target IS NULL, struct(distance, source), NULL)) AS arrived"
        ),
        F.expr("count(target) AS ways_on"),
        F.expr("max(target) AS next_target"),
        F.expr("max(if(target IS NULL, NULL, distance)) AS next_distance"),
    )

    def build_path_sql(
        condition: str,
        target: str,
        added_distance: str,
        source="source",
        is_new="false",
    ) -> str:
        distance = f"least(distance + {added_distance}, {_ENDLESS})"
        fields = f"{target} AS target, {distance} AS distance, {source} AS source"
        return f"if({condition}, struct({fields}, {is_new} AS is_new), NULL)"

    candidates = [
        build_path_sql(
            "arrived IS NOT NULL",
            "NULL",
            "arrived.distance",
            "arrived.source",
            is_new="true",
        ),
        build_path_sql("ways_on = 1", "next_target", "next_distance"),
        build_path_sql("ways_on > 1 OR target IS NULL", "target", "0"),
    ]
    targets = paths.reduced_to(node_summary_df.withColumnRenamed("node", "target"))
    joined_df = lookup(paths.rows, targets, "target")
    extended = _keep_best_paths(
        explode_non_null_structs(joined_df, ["node"], list(map(F.expr, candidates))),
        distance_agg,
    )
    paths.folder.remove()
    return extended
