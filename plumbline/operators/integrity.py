"""Transitive referential integrity checks and impact analysis over foreign keys."""

from collections.abc import Iterable
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.frames import Tables, union_all
from plumbline.functions.values import column
from plumbline.operators.findings import HIGH
from plumbline.operators.graphs import (
    resolve_parent_chains,
    find_longest_paths,
    find_nearest_sources,
)
from plumbline.operators.joins import lookup
from plumbline.relations import Relation
from plumbline.scratch import Staged, stage


def reference_chains(table: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Classify each key's parent chain as ``rooted``, ``orphaned`` or ending in a ``loop``.

    If rows with the same key reference different parents, the smallest is followed.
    """
    parents_df = (
        table.filter(column(key).isNotNull())
        .groupBy(column(key).alias("node"))
        .agg(F.min(column(parent_key)).alias("parent"))
    )
    return resolve_parent_chains(parents_df).select(
        F.col("node").alias("id"),
        "outcome",
        F.col("end").alias("end_id"),
        F.col("depth").cast("int"),
    )


def finding_impact(findings: DataFrame, profile: DataFrame) -> DataFrame:
    """Return tables with a breaking schema change and their transitive foreign key dependents.

    ``findings`` and the rich ``profile`` each cover one run. Every table is returned with its
    ``distance`` in foreign key hops from the nearest ``source_table`` with such a change.
    """
    is_breaking = (F.col("severity") == HIGH) & (F.col("category") == "schema_change")
    sources_df = findings.filter(is_breaking & (F.col("table_name") != ""))
    edges_df = profile.filter(
        F.col("is_foreign_key") & (F.col("fk_target_table") != "")
    )
    node = F.col("table_name").alias("node")
    impacted_df = find_nearest_sources(
        edges_df.select(node, F.col("fk_target_table").alias("target")),
        sources_df.select(node),
    )
    return impacted_df.select(
        F.col("node").alias("table_name"),
        F.col("distance").cast("int"),
        F.col("source").alias("source_table"),
    )


def orphan_cascade(tables: Tables, relations: Iterable[Relation]) -> DataFrame:
    """Count the rows a cascading delete of orphans would remove, per table, id and round.

    ``removal_round`` is 1 for a row that references a missing id, and otherwise one more than that
    of the last row removed with the referenced id. An id stays valid while any row has it.

    Every relation needs a primary key (its id), and foreign keys must reference primary keys.
    Tables must not have circular dependencies, and a self-referencing table can have no other
    foreign key.
    """
    relations = {relation.name: relation for relation in relations}
    dependencies = {
        name: {key.target_table for key in relation.foreign_keys} - {name}
        for name, relation in relations.items()
    }
    for relation in relations.values():
        _validate_foreign_keys(relation, relations)

    id_rounds_by_table: dict[str, Staged] = {}
    removal_dfs = []
    for name in TopologicalSorter(dependencies).static_order():
        relation, table = relations[name], tables[name]
        if any(key.target_table == name for key in relation.foreign_keys):
            id_rounds_by_table[name] = _get_self_referencing_removal_rounds(
                table, relation
            )
        row_rounds_df = _get_row_removal_rounds(table, relation, id_rounds_by_table)
        if name not in id_rounds_by_table and any(
            name in targets for targets in dependencies.values()
        ):
            id_rounds_by_table[name] = _aggregate_removal_rounds(row_rounds_df)
        removal_groups = row_rounds_df.filter(F.isnotnull("removal_round")).groupBy(
            "id", "removal_round"
        )
        counts_df = removal_groups.agg(F.count("*").alias("removed_rows"))
        removal_dfs.append(counts_df.select(F.lit(name).alias("table_name"), "*"))
    return union_all(removal_dfs)


def _validate_foreign_keys(relation: Relation, relations: dict[str, Relation]) -> None:
    if not relation.primary_key:
        raise ValueError(f"{relation.name} has no primary key")
    for key in relation.foreign_keys:
        target = relations.get(key.target_table)
        if target is None or key.target_column != target.primary_key:
            raise ValueError(
                f"{relation.name}.{key.column} does not point to a given primary key"
            )
        if target is relation and len(relation.foreign_keys) > 1:
            raise ValueError(
                f"{relation.name} points at itself and has other foreign keys"
            )


def _get_row_removal_rounds(
    table: DataFrame, relation: Relation, id_rounds_by_table: dict[str, Staged]
) -> DataFrame:
    """Return each row's id and the round of its first foreign key violation; null if none."""
    keys_by_alias = {
        f"key_{index}": key for index, key in enumerate(relation.foreign_keys)
    }
    df = keys_df = table.select(
        column(relation.primary_key).alias("id"),
        F.lit(None).cast("int").alias("removal_round"),
        *(column(key.column).alias(alias) for alias, key in keys_by_alias.items()),
    )
    for alias, key in keys_by_alias.items():
        target = id_rounds_by_table[key.target_table]
        target_ids_df = target.rows.select(
            F.col("id").alias(alias), "gone_after", F.lit(True).alias("found")
        )
        violation_round = F.when(F.col("found"), F.col("gone_after") + 1).when(
            F.isnotnull(alias), 1
        )
        df = (
            lookup(df, target.reduced_to(target_ids_df), alias, keys=keys_df)
            .withColumn("removal_round", F.least("removal_round", violation_round))
            .drop("gone_after", "found")
        )
    return df.select("id", "removal_round")


def _aggregate_removal_rounds(row_rounds_df: DataFrame) -> Staged:
    """Stage each id with ``gone_after``: the round its last row is removed; null if any remain."""
    last_removal_round = F.when(
        F.every(F.isnotnull("removal_round")), F.max("removal_round")
    )
    return stage(
        row_rounds_df.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(last_removal_round.alias("gone_after"))
    )


def _get_self_referencing_removal_rounds(
    table: DataFrame, relation: Relation
) -> Staged:
    """Stage each id of a self-referencing table with its ``gone_after`` removal round.

    An id is removed if every path from it leads to a missing id, and its round is the length of
    the longest path. A row with a null parent keeps its id valid, like one that references itself.
    """
    node = column(relation.primary_key)
    parent = column(relation.foreign_keys[0].column)
    edges_df = table.filter(node.isNotNull()).select(
        node.alias("node"), F.ifnull(parent, node).alias("target")
    )
    ids_df = edges_df.select("node").distinct()
    missing_ids_df = (
        edges_df.select(F.col("target").alias("node"))
        .distinct()
        .join(ids_df, "node", "left_anti")
    )
    id_rounds_df = ids_df.join(
        find_longest_paths(edges_df, missing_ids_df), "node", "left"
    ).select(
        F.col("node").alias("id"), F.col("distance").cast("int").alias("gone_after")
    )
    return stage(id_rounds_df)
