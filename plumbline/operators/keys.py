"""Auditing primary and foreign keys."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.frames import create_local_df, union_all
from plumbline.functions.values import is_integer
from plumbline.operators.checks import build_join_keys
from plumbline.relations import ForeignKey, Relation
from plumbline.scratch import union_in_batches

_AUDIT_SCHEMA = (
    "table_name string, column_name string, key_kind string, "
    "row_count bigint, null_rows bigint, bad_values bigint, bad_rows bigint"
)
_KEYS_PER_SHUFFLE = 16

# Integer keys that differ only in this many low-order bits share a bitmap word.
_WORD_BITS = 3


@dataclass(frozen=True)
class _Key:
    table_name: str
    column_name: str
    key_kind: str


def audit_keys(
    spark: SparkSession,
    relations: Iterable[Relation],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Return one row per declared key, with ``holds`` indicating whether its constraint is met.

    Bad values are duplicate primary keys, or foreign keys missing from the target. Nulls violate
    only primary keys. A column and the keys that reference it share one shuffle.
    """
    read_table = cache(read_table)
    keys_by_target = defaultdict(list)
    for relation in relations:
        name = relation.name
        primary_key = relation.primary_key
        declared_keys = [("foreign", key) for key in relation.foreign_keys]
        declared_keys += (
            [("primary", ForeignKey(primary_key, name, primary_key))]
            if primary_key
            else []
        )
        for key_kind, key in declared_keys:
            target = (
                key.target_table,
                key.target_column,
                read_table(name).schema[key.column].dataType,
            )
            keys_by_target[target].append(_Key(name, key.column, key_kind))

    audit_dfs = [
        _audit_key_group(batch, read_table(target_table), target_column, read_table)
        for (target_table, target_column, _), keys in keys_by_target.items()
        for batch in batched(keys, _KEYS_PER_SHUFFLE)
    ]
    is_valid = F.expr("bad_values = 0 AND (key_kind = 'foreign' OR null_rows = 0)")
    return union_in_batches(
        [create_local_df(spark, [], _AUDIT_SCHEMA), *audit_dfs]
    ).withColumn("holds", is_valid)


def _audit_key_group(
    keys: Sequence[_Key],
    target: DataFrame,
    target_name: str,
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Audit keys of one data type by counting values in the target (``n0``) and each foreign key."""
    values_by_source, audit_structs = {}, []
    for source_id, key in enumerate(keys, start=1):
        table = read_table(key.table_name)
        value, target_value = build_join_keys(
            table, key.column_name, target, target_name
        )
        if key.key_kind == "primary":
            count_col, is_violation = "n0", "n0 > 1"
        else:
            count_col = f"n{source_id}"
            is_violation = f"n{source_id} > 0 AND n0 = 0"
            values_by_source[source_id] = table.select(value.alias("value"))
        metric_exprs = [
            f"sum({count_col})",
            f"sum({count_col}) FILTER (WHERE value IS NULL)",
            f"count(value) FILTER (WHERE {is_violation})",
            f"sum({count_col}) FILTER (WHERE value IS NOT NULL AND {is_violation})",
        ]
        counts = (F.expr(f"ifnull({metric_expr}, 0)") for metric_expr in metric_exprs)
        audit_structs.append(
            F.struct(*map(F.lit, astuple(key)), *counts).cast(
                f"struct<{_AUDIT_SCHEMA}>"
            )
        )

    values_by_source[0] = target.select(target_value.alias("value"))
    return (
        union_all(
            df.withColumn("source", F.lit(source_id))
            for source_id, df in values_by_source.items()
        )
        .groupBy("value")
        .agg(
            *(
                F.expr(f"count_if(source = {source_id}) AS n{source_id}")
                for source_id in values_by_source
            )
        )
        .agg(F.array(*audit_structs).alias("totals"))
        .select(F.inline("totals"))
    )


def screen_orphans(
    table: DataFrame, name: str, target: DataFrame, target_name: str
) -> DataFrame:
    """Find orphans like ``check_orphans`` for two large tables, in one shuffle with no join or sort.

    Adjacent integer keys share a bitmap word, with a bit for each key present in the target and a
    count for each key the table references. Both sides are partially aggregated by word, so a
    range of ids is shuffled as one row and a hot key as one count. Each non-integer key gets its
    own word.
    """
    key, target_key = build_join_keys(table, name, target, target_name)
    foreign_keys_df = table.select(key.alias("value"), F.lit(True).alias("is_used"))
    target_keys_df = target.select(
        target_key.alias("value"), F.lit(False).alias("is_used")
    )
    if is_integer(data_type := foreign_keys_df.schema["value"].dataType):
        offsets = range(2**_WORD_BITS)
        word_expr, offset_expr = (
            f"shiftright(value, {_WORD_BITS})",
            f"int(value & {offsets[-1]})",
        )
        value_expr = (
            f"cast(shiftleft(word, {_WORD_BITS}) + place AS {data_type.simpleString()})"
        )
    else:
        offsets, word_expr, offset_expr, value_expr = range(1), "value", "0", "word"

    counts_sql = ", ".join(
        f"count_if(is_used AND {offset_expr} = {offset})" for offset in offsets
    )
    return (
        foreign_keys_df.unionByName(target_keys_df)
        .filter(F.isnotnull("value"))
        .groupBy(F.expr(f"{word_expr} AS word"))
        .agg(
            F.expr(f"bit_or(if(is_used, 0, shiftleft(1, {offset_expr}))) AS known"),
            F.expr(f"array({counts_sql}) AS counts"),
        )
        .selectExpr("word", "known", "posexplode(counts) AS (place, orphaned_count)")
        .filter("orphaned_count > 0 AND getbit(known, place) = 0")
        .selectExpr(f"{value_expr} AS orphaned_value", "orphaned_count")
    )
