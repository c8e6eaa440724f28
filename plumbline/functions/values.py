"""Data type predicates for profiling, and helpers to build, compare and format column values."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape a string as a SQL literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    return F.expr(quoted(name))


def array_literal(values: list, kind: DataType | str) -> Column:
    """Build a constant array from one JSON string, avoiding ``lit``'s per-element JVM calls."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def string_array_literal(values: Iterable[str]) -> Column:
    return array_literal(list(values), "array<string>")


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def make_typed_struct(struct_type: StructType, **fields: Column | str | int) -> Column:
    """Build a struct of type ``struct_type``, filling missing fields with null."""
    null = F.lit(None)
    return F.struct(
        *(F.lit(fields.get(name, null)) for name in struct_type.names)
    ).cast(struct_type)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels).cast("array<string>"))


def format_message(template: str, *values: Column) -> Column:
    """Replace each ``%s`` in the template with the corresponding value cast to string."""
    return F.format_string(template, *(value.cast("string") for value in values))


def null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def is_numeric(kind: DataType) -> bool:
    return isinstance(kind, NumericType)


def is_integer(kind: DataType) -> bool:
    return isinstance(kind, IntegralType)


def is_exact_number(kind: DataType) -> bool:
    return isinstance(kind, (IntegralType, DecimalType))


def is_text(kind: DataType) -> bool:
    return isinstance(kind, (StringType, VarcharType, CharType))


def is_temporal(kind: DataType) -> bool:
    return isinstance(kind, (DateType, TimestampType, TimestampNTZType))


def is_nested(kind: DataType) -> bool:
    return isinstance(kind, (ArrayType, MapType, StructType, VariantType))


def is_natively_groupable(kind: DataType) -> bool:
    if isinstance(kind, ArrayType):
        return is_natively_groupable(kind.elementType)
    if isinstance(kind, StructType):
        return all(is_natively_groupable(field.dataType) for field in kind)
    if isinstance(kind, StringType):
        return kind == StringType()
    return not isinstance(kind, (MapType, VariantType))


def to_comparable(value: Column, kind: DataType) -> Column:
    """Normalize a value so that it can be grouped by exact content.

    Maps become sorted entry arrays, variants become JSON, and string collations are removed.
    """
    if is_natively_groupable(kind):
        return value
    if isinstance(kind, StringType):
        return value.cast("string")
    if isinstance(kind, VariantType):
        return F.to_json(value)
    if isinstance(kind, ArrayType):
        return F.transform(
            value, lambda element: to_comparable(element, kind.elementType)
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return F.sort_array(to_comparable(F.map_entries(value), ArrayType(entry_type)))
    fields = {
        field.name: to_comparable(value[field.name], field.dataType) for field in kind
    }
    return F.when(value.isNotNull(), make_struct(**fields))


def to_canonical_string(value: Column, kind: DataType) -> Column:
    """Format a value for rules and frequent-value lists: ``12.50``, ``true``, ``2025-03-01``.

    Binary values are formatted as hex, nested values as JSON, and -0.0 as 0.0.
    """
    if isinstance(kind, BinaryType):
        return F.hex(value)
    if isinstance(kind, VariantType):
        return F.to_json(value)
    if is_nested(kind):
        return F.to_json(to_comparable(value, kind))
    if isinstance(kind, (FloatType, DoubleType)):
        return (value + F.lit(0).cast(kind)).cast("string")
    return value.cast("string")


def has_string_equality_semantics(kind: DataType, other_kind: DataType) -> bool:
    """Check whether value equality and string equality are equivalent for these two types.

    This is false for time-zone-aware timestamps: when daylight saving ends, two different instants
    can format to the same string.
    """
    if is_integer(kind) and is_integer(other_kind):
        return True
    safe_types = (NumericType, BooleanType, BinaryType, DateType, TimestampNTZType)
    return kind == other_kind and isinstance(kind, safe_types)


def normalize_join_key(value: Column, kind: DataType, other_kind: DataType) -> Column:
    """Normalize a join key for comparison with a key of type ``other_kind``.

    Both sides resolve to a common type. Incompatible types are compared as strings, because an
    implicit cast would fail the job on the first value that cannot be converted.
    """
    if kind == other_kind:
        return to_comparable(value, kind)
    if is_integer(kind) and is_integer(other_kind):
        return value.cast("bigint")
    if is_exact_number(kind) and is_exact_number(other_kind):
        scale = max(getattr(key_type, "scale", 0) for key_type in (kind, other_kind))
        return value.try_cast(DecimalType(38, scale))
    if is_numeric(kind) and is_numeric(other_kind):
        return value.cast("double")
    return to_canonical_string(value, kind)
