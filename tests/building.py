"""Builders for small test DataFrames. All test data is synthetic."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.frames import create_local_df
from plumbline.schemas import FINDINGS_AS_TEXT, PROFILE, RICH_PROFILE, RULES

NAN, INF = float("nan"), float("inf")


def day(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 3, day_of_month, hour, minute)


def table(schema: str | StructType, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(SparkSession.active(), rows, schema)


def single_column_df(column_ddl: str, values: Iterable) -> DataFrame:
    return table(column_ddl, [(value,) for value in values])


def from_records(
    schema: StructType, defaults: dict, records: Iterable[dict]
) -> DataFrame:
    return table(
        schema,
        [tuple(map((defaults | record).get, schema.names)) for record in records],
    )


DEFAULT_COLUMN_PROFILE = {
    "table_name": "t",
    "column_name": "c",
    "data_type": "int",
    "row_count": 100,
    "null_count": 0,
    "null_pct": 0.0,
    "distinct_count": 50,
    "empty_string_count": 0,
    "profiled_at": day(1),
    "is_nullable": True,
    "distinct_pct": 50.0,
    "is_unique": False,
    "is_primary_key": False,
    "empty_string_pct": 0.0,
    "is_foreign_key": False,
}


def make_column_profile(run: int, name: str = "c", **overrides) -> dict:
    """Build a column profile record for day ``run``, with ``overrides`` for the default metrics."""
    return {"profiled_at": day(run), "column_name": name, **overrides}


def history(*records: dict) -> DataFrame:
    return from_records(PROFILE, DEFAULT_COLUMN_PROFILE, records)


def rich_history(*records: dict) -> DataFrame:
    return from_records(RICH_PROFILE, DEFAULT_COLUMN_PROFILE, records)


def profile_deliveries_df(*records: dict) -> DataFrame:
    schema = StructType(list(PROFILE)).add("delivery_id", "long")
    return from_records(
        schema.add("received_at", "timestamp_ntz"), DEFAULT_COLUMN_PROFILE, records
    )


def make_rule(kind: str, name: str = "c", **params) -> dict:
    return {"rule_kind": kind, "column_name": name, **params}


def suite(*rules: dict) -> DataFrame:
    records = [
        {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules, start=1)
    ]
    return from_records(RULES, {"table_name": "t", "rule_order": 1}, records)


def make_raw_finding(finding_id: str, run: int = 1, **fields) -> dict:
    return {
        "finding_id": finding_id,
        "detected_at": f"{day(run).isoformat()}Z",
        **fields,
    }


def raw_findings_df(*records: dict) -> DataFrame:
    defaults = {
        "table_name": "t",
        "column_name": "c",
        "severity": "HIGH",
        "category": "outliers",
    }
    return from_records(FINDINGS_AS_TEXT, defaults, records)
