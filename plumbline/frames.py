"""Small helpers for building and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from plumbline.functions.values import (
    column,
    to_comparable,
    is_natively_groupable,
    quoted,
)

Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def get_spark_session(tables: Tables) -> SparkSession:
    """Return the tables' SparkSession, or the active session if there are no tables."""
    return next(iter(tables.values())).sparkSession if tables else SparkSession.active()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side metadata, using Arrow to avoid a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.selectExpr([quoted(name) for name in names])


def with_comparable_columns(df: DataFrame) -> DataFrame:
    """Normalize columns such as maps and variants so they can be grouped and hashed by value."""
    fields = [field for field in df.schema if not is_natively_groupable(field.dataType)]
    exprs = {
        field.name: to_comparable(column(field.name), field.dataType)
        for field in fields
    }
    return df.withColumns(exprs) if exprs else df


def get_column_names_by_type(
    df: DataFrame, predicate: Callable[[DataType], bool]
) -> list[str]:
    return [field.name for field in df.schema if predicate(field.dataType)]


def select_columns_by_type(
    tables: Tables, predicate: Callable[[DataType], bool]
) -> dict[str, DataFrame]:
    """Select the columns of each table whose data type satisfies ``predicate``."""
    return {
        name: select_columns(df, get_column_names_by_type(df, predicate))
        for name, df in tables.items()
    }


def for_each_table(
    tables: Tables, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each table and union the results, adding a ``table_name`` column."""
    return union_all(
        transform(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def explode_non_null_structs(
    df: DataFrame, keep_cols: Sequence[str], structs: Sequence[Column]
) -> DataFrame:
    """Emit one row per non-null struct, flattening its fields into columns.

    This lets several checks share a single scan of ``df``; a union would scan it once per check.
    """
    return (
        df.select(*keep_cols, F.explode(F.array(*structs)).alias("emitted"))
        .where(F.col("emitted").isNotNull())
        .select(*keep_cols, "emitted.*")
    )
