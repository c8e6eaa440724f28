"""Finding foreign keys in tables that declare none."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.frames import (
    Tables,
    columns_of_type,
    for_each_table,
    local_frame,
    session_of,
    union_all,
)
from plumbline.functions.exact import percent_column
from plumbline.functions.values import is_integer, quoted
from plumbline.operators.suggest import MAX_CATEGORY_VALUES
from plumbline.operators.tallies import count_profile, non_null_count
from plumbline.schemas import COLUMN_KEY
from plumbline.scratch import stage


def discover_foreign_keys(
    tables: Tables, min_unique_pct: int = 95, min_contained_pct: int = 95
) -> DataFrame:
    """Pairs of integer columns in which one's values nearly all occur in a nearly unique other.

    Columns with as few values as a category are not proposed. One shuffle finds, for each value,
    the set of columns that hold it; only the different sets are expanded into pairs of columns.
    """
    integers = columns_of_type(tables, is_integer)
    columns = [
        (name, column) for name, table in integers.items() for column in table.columns
    ]
    ids = [(number, *names) for number, names in enumerate(columns)]
    named = local_frame(
        session_of(tables), ids, "id int, table_name string, column_name string"
    )

    sets = stage(_count_holder_sets(integers, len(columns))).rows
    members = sets.withColumn("id", F.explode("ids"))
    distinct = F.col("distinct_count")
    contained = F.col("contained_count")
    sizes = (
        members.groupBy("id")
        .agg(F.sum("count").alias("distinct_count"))
        .join(named, "id")
    )
    sources = sizes.filter(distinct > MAX_CATEGORY_VALUES)
    targets = (
        sizes.join(for_each_table(integers, count_profile), COLUMN_KEY)
        .filter(distinct * 100 >= non_null_count() * min_unique_pct)
        .selectExpr(
            "id AS target_id",
            "table_name AS target_table",
            "column_name AS target_column",
        )
    )
    # Sources and targets have at most one row per column.
    return (
        members.join(F.broadcast(sources), "id")
        .withColumn("target_id", F.explode(F.array_remove("ids", F.col("id"))))
        .join(F.broadcast(targets), "target_id")
        .groupBy(*COLUMN_KEY, "target_table", "target_column", "distinct_count")
        .agg(F.sum("count").alias("contained_count"))
        .filter(contained * 100 >= distinct * min_contained_pct)
        .select("*", percent_column("contained_pct", contained, distinct))
    )


def _count_holder_sets(integers: Tables, width: int) -> DataFrame:
    """How many values each set of columns, ``ids``, holds and no other. Sets travel as bits."""
    cells, first_id = [], 0
    for table in integers.values():
        values = F.array(*map(quoted, table.columns)).cast("array<bigint>")
        exploded = table.select(F.posexplode(values).alias("position", "value"))
        cells.append(exploded.selectExpr(f"position + {first_id} AS id", "value"))
        first_id += len(table.columns)

    words = [
        f"bit_or(if(id div 64 = {n}, shiftleft(1L, id), 0))"
        for n in range(width // 64 + 1)
    ]
    ids = (
        f"filter(sequence(0, {width}), id -> getbit(bits[int(id div 64)], id % 64) = 1)"
    )
    return (
        union_all(cells)
        .filter(F.isnotnull("value"))
        .groupBy("value")
        .agg(F.expr(f"array({', '.join(words)}) AS bits"))
        .groupBy("bits")
        .count()
        .selectExpr(f"{ids} AS ids", "count")
    )
