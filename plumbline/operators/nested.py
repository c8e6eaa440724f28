"""Profiling of values nested in struct, array and map columns."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from plumbline.frames import create_local_df
from plumbline.functions.values import column, is_text, make_struct, to_canonical_string

_LEAVES_TYPE = "array<struct<path:string,value:string,is_text:boolean>>"


def profile_nested(table: DataFrame) -> DataFrame:
    """Return value, null, distinct and empty-string counts for each path in the nested columns.

    Paths have the form ``card.brand`` for a struct field, ``tags[]`` for array elements and
    ``attrs.<key>`` for each key found in a map, to any depth. A null container has no values.
    """
    nested_fields = [
        f
        for f in table.schema
        if isinstance(f.dataType, (StructType, ArrayType, MapType))
    ]
    leaves = [
        _extract_leaves(F.lit(f.name), column(f.name), f.dataType)
        for f in nested_fields
    ]
    counts_df = (
        table.select(F.inline(_concat_leaves(leaves)))
        .groupBy("path", "value", "is_text")
        .agg(F.count("*").alias("n"))
    )
    zero_counts = [
        (path, 0) for f in nested_fields for path in _declared_paths(f.name, f.dataType)
    ]
    declared_paths_df = create_local_df(
        table.sparkSession, zero_counts, "path string, n bigint"
    )

    def count_values_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        counts_df.unionByName(declared_paths_df, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.sum("n").alias("value_count"),
            count_values_where(F.isnull("value")).alias("null_count"),
            F.count("value").alias("distinct_count"),
            count_values_where(F.col("is_text") & (F.col("value") == "")).alias(
                "empty_string_count"
            ),
        )
    )


def _concat_leaves(leaves: list[Column]) -> Column:
    return F.concat(F.array().cast(_LEAVES_TYPE), *leaves)


def _extract_leaves(path: Column, value: Column, data_type: DataType) -> Column:
    """Recursively flatten a value into an array of its scalar leaves, each with its path."""

    def build_child_path(*segments: Column | str) -> Column:
        return F.concat(path, *map(F.lit, segments))

    def extract_element_leaves(element: Column) -> Column:
        return _extract_leaves(build_child_path("[]"), element, data_type.elementType)

    def extract_entry_leaves(entry: Column) -> Column:
        key = to_canonical_string(entry["key"], data_type.keyType)
        return _extract_leaves(
            build_child_path(".", key), entry["value"], data_type.valueType
        )

    if isinstance(data_type, StructType):
        leaves = _concat_leaves(
            [
                _extract_leaves(
                    build_child_path(".", f.name), value[f.name], f.dataType
                )
                for f in data_type
            ]
        )
    elif isinstance(data_type, ArrayType):
        leaves = F.flatten(F.transform(value, extract_element_leaves))
    elif isinstance(data_type, MapType):
        leaves = F.flatten(F.transform(F.map_entries(value), extract_entry_leaves))
    else:
        leaf = make_struct(
            path=path,
            value=to_canonical_string(value, data_type),
            is_text=F.lit(is_text(data_type)),
        )
        return F.array(leaf)
    return F.when(value.isNotNull(), leaves).otherwise(_concat_leaves([]))


def _declared_paths(path: str, data_type: DataType) -> Iterator[str]:
    """Yield the leaf paths known from the schema alone, which excludes paths through a map."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _declared_paths(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _declared_paths(f"{path}[]", data_type.elementType)
    elif not isinstance(data_type, MapType):
        yield path
