"""Helpers for annotating documents that may have extra columns, null ids or duplicate ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Replaces a null id or turn number so that it sorts last.
NULL_ID_SENTINEL = 2**63 - 1

DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc bigint, variant bigint"


def key_columns() -> list[Column]:
    """Return the document join and sort key: the id, then a text hash to disambiguate duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return [doc_id.alias("doc"), F.xxhash64("text").alias("variant")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), F.col("text").cast("string").alias("text"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    name = unique_column_name(df, "result")
    struct_df = df.select("*", F.explode(F.array(struct_col)).alias(name))
    return (
        struct_df.drop(*struct_df.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def join_document_annotations(
    docs: DataFrame, annotations: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``annotations`` and add the fields ``build_result`` returns for each match or null."""
    name = unique_column_name(docs, "fact")
    annotation = F.col(name)
    join_conditions = [
        annotation[field] == key
        for field, key in zip(DOC_KEY, key_columns(), strict=True)
    ]
    joined = docs.join(
        annotations.select(F.struct("*").alias(name)), join_conditions, "left"
    )
    return with_struct_fields(joined, build_result(annotation)).drop(name)


def filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by a condition on the columns ``annotate`` adds, returning the original rows."""
    return (
        annotate(docs.select(F.struct("*").alias("row"), "text"))
        .filter(condition)
        .select("row.*")
    )
