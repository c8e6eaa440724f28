"""How often each value occurs in each column: the one shuffle behind all exact statistics.

A table is scanned once and turned into cells, one per row and column. Cells keep their own types,
so nothing is cast to text before it has been counted. Each task counts its cells before the
shuffle, which collapses hot values and nulls, and the shuffle key is the value, so a column's work
spreads over the whole cluster.
"""

from collections.abc import Mapping, Sequence
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
)

from plumbline.frames import (
    Tables,
    empty_frame,
    session_of,
    union_all,
    with_comparable_columns,
)
from plumbline.functions.values import (
    constant,
    is_integer,
    is_numeric,
    is_text,
    quoted,
    text_form,
)
from plumbline.schemas import COLUMN_LIST, FREQUENCIES

# Beyond about this width the generated code grows too large to be compiled well. Wider tables are
# read in groups of columns, which in a columnar file still reads every byte once.
COLUMNS_PER_SCAN = 50

# A double tells apart all numbers of up to this many digits.
_DOUBLE_DIGITS = 15


def value_frequencies(
    tables: Tables, by: Mapping[str, Column] | None = None
) -> DataFrame:
    """One row per ``column_id`` and different value, null included, with its ``n_records``.

    Ids count the tables' columns from 0; they group and sort faster than the names that
    ``name_columns`` gives them. ``value`` is the text form and ``number`` the value of a numeric
    column as a double; where that may be rounded, ``excess`` orders the values that share it.
    ``is_null`` and ``is_empty`` mark null and the empty string. ``by`` names expressions over the
    table's rows whose groups are counted apart.
    """
    parts, next_id = [], 0
    for table in tables.values():
        for fields in batched(_fields_by_slot(table), COLUMNS_PER_SCAN):
            parts.append(_count_cells(table, fields, next_id, by or {}))
            next_id += len(fields)
    return union_all(parts) if parts else empty_frame(session_of(tables), FREQUENCIES)


def name_columns(rows: DataFrame, tables: Tables) -> DataFrame:
    """Replace ``column_id`` by the column's table, name, type and nullability."""
    columns = [
        {
            "table_name": name,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
        }
        for name, table in tables.items()
        for field in _fields_by_slot(table)
    ]
    described = F.get(constant(columns, ArrayType(COLUMN_LIST)), "column_id")
    return (
        rows.withColumn("column_id", described)
        .select("column_id.*", "*")
        .drop("column_id")
    )


def _slot_type(field: StructField) -> DataType:
    if is_integer(field.dataType):
        return LongType()
    return StringType() if is_text(field.dataType) else field.dataType


def _fields_by_slot(table: DataFrame) -> list[StructField]:
    """The order of the ids: columns that share a slot are neighbours."""
    return sorted(table.schema, key=lambda field: _slot_type(field).json())


def _count_cells(
    table: DataFrame,
    fields: Sequence[StructField],
    first_id: int,
    by: Mapping[str, Column],
) -> DataFrame:
    """A cell is a column's id and one slot per type, of which only its own is filled.

    A row's values are packed into one array per slot, and every id falls inside exactly one.
    """
    slots = {}
    packed = []
    unpacked = []
    next_id = first_id
    for kind, neighbours in groupby(fields, _slot_type):
        names, slot = [quoted(field.name) for field in neighbours], f"slot_{len(slots)}"
        slots[kind] = slot
        packed.append(F.expr(f"array({', '.join(names)}) AS {slot}"))
        unpacked.append(f"get({slot}, column_id - {next_id}) AS {slot}")
        next_id += len(names)

    counted = (
        with_comparable_columns(table)
        .select(*(group.alias(name) for name, group in by.items()), *packed)
        .selectExpr("*", f"explode(sequence({first_id}, {next_id - 1})) AS column_id")
        .selectExpr(*by, "column_id", *unpacked)
        .groupBy(*by, "column_id", *slots.values())
        .agg(F.expr("count(*) AS n_records"))
    )

    texts = [
        text_form(F.expr(slot), counted.schema[slot].dataType)
        for slot in slots.values()
    ]
    numbers = [f"double({slot})" for kind, slot in slots.items() if is_numeric(kind)]
    excesses = [_excess(slot, kind) for kind, slot in slots.items()]
    unfilled = [f"{slot} IS NULL" for slot in slots.values()]
    return counted.select(
        *by,
        "column_id",
        F.coalesce(*texts).alias("value"),
        F.expr(f"coalesce({', '.join([*numbers, 'double(NULL)'])}) AS number"),
        F.expr(f"coalesce({', '.join(excesses)}) AS excess"),
        F.expr(f"{' AND '.join(unfilled)} AS is_null"),
        F.expr(f"{slots.get(StringType(), 'NULL')} <=> '' AS is_empty"),
        "n_records",
    )


def _excess(slot: str, kind: DataType) -> str:
    """How far a long integer or decimal lies above its double; null for all other values."""
    kind = DecimalType(19, 0) if is_integer(kind) else kind
    if not isinstance(kind, DecimalType) or kind.precision <= _DOUBLE_DIGITS:
        return "double(NULL)"
    rounded = f"try_cast(double({slot}) AS decimal({min(kind.precision + 1, 38)}, {kind.scale}))"
    is_long = f"abs(double({slot})) >= 1e{_DOUBLE_DIGITS - kind.scale}"
    return f"if({is_long}, double({slot} - {rounded}), NULL)"
