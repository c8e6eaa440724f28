"""Schemas of the tables that the monitor maintains."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()

COLUMN_KEY = ["table_name", "column_name"]
HISTORY_KEY = [*COLUMN_KEY, "profiled_at"]


def _struct(*base_fields: StructField, **field_types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, dtype) for name, dtype in field_types.items()),
        ]
    )


COLUMN_LIST = _struct(
    table_name=_STRING, column_name=_STRING, data_type=_STRING, is_nullable=_BOOLEAN
)

COLUMN_STATISTICS = _struct(
    table_name=_STRING,
    column_name=_STRING,
    data_type=_STRING,
    row_count=_LONG,
    null_count=_LONG,
    null_pct=_DOUBLE,
    distinct_count=_LONG,
    min_value=_DOUBLE,
    max_value=_DOUBLE,
    empty_string_count=_LONG,
)

PROFILE = _struct(*COLUMN_STATISTICS, profiled_at=_TIMESTAMP_NTZ)

RICH_PROFILE = _struct(
    *PROFILE,
    is_nullable=_BOOLEAN,
    distinct_pct=_DOUBLE,
    is_unique=_BOOLEAN,
    is_primary_key=_BOOLEAN,
    empty_string_pct=_DOUBLE,
    p25=_DOUBLE,
    p50=_DOUBLE,
    p75=_DOUBLE,
    p95=_DOUBLE,
    is_foreign_key=_BOOLEAN,
    fk_target_table=_STRING,
    fk_target_column=_STRING,
    most_common_values=ArrayType(_struct(value=_STRING, count=_LONG)),
    # Null unless the profile comes from a sample.
    sampled_rows=_LONG,
)

FREQUENCIES = _struct(
    column_id=IntegerType(),
    value=_STRING,
    number=_DOUBLE,
    excess=_DOUBLE,
    is_null=_BOOLEAN,
    is_empty=_BOOLEAN,
    n_records=_LONG,
)

COLUMN_PERCENTILES = _struct(
    table_name=_STRING,
    column_name=_STRING,
    value_count=_LONG,
    p25=_DOUBLE,
    p50=_DOUBLE,
    p75=_DOUBLE,
    p95=_DOUBLE,
)

KEY_FLAGS = _struct(
    table_name=_STRING,
    column_name=_STRING,
    is_primary_key=_BOOLEAN,
    is_foreign_key=_BOOLEAN,
    fk_target_table=_STRING,
    fk_target_column=_STRING,
)

FAILURE = _struct(
    column_name=_STRING,
    check_type=_STRING,
    metric=_DOUBLE,
    baseline_type=_STRING,
    current_type=_STRING,
    message=_STRING,
)

RULE_ARGUMENTS = _struct(
    baseline_pct=_DOUBLE,
    threshold_multiplier=_DOUBLE,
    max_pct=_DOUBLE,
    lower_bound=_DOUBLE,
    upper_bound=_DOUBLE,
    target_table=_STRING,
    target_column=_STRING,
    accepted_values=ArrayType(_STRING),
)

RULE_BODY = _struct(
    *_struct(
        table_name=_STRING,
        column_name=_STRING,
        rule_kind=_STRING,
        rule_order=IntegerType(),
    ),
    *RULE_ARGUMENTS,
)

RULES = _struct(*_struct(rule_id=_LONG), *RULE_BODY)

RULE_FAILURES = _struct(
    *RULES[:4],
    row_id=_LONG,
    failing_value=_STRING,
    outlier_value=_DOUBLE,
    violation_type=_STRING,
    n_records=_LONG,
    observed_pct=_DOUBLE,
    limit_pct=_DOUBLE,
)

FINDING_BODY = _struct(
    table_name=_STRING,
    column_name=_STRING,
    severity=_STRING,
    category=_STRING,
    message=_STRING,
    detail=_STRING,
    current_value=_STRING,
    baseline_value=_STRING,
)

FINDINGS = _struct(
    *_struct(finding_id=_STRING), *FINDING_BODY, detected_at=_TIMESTAMP_NTZ
)

FINDINGS_AS_TEXT = _struct(**dict.fromkeys(FINDINGS.names, _STRING))

ISSUE_OCCURRENCES = _struct(
    table_name=_STRING,
    column_name=_STRING,
    category=_STRING,
    first_seen=_TIMESTAMP_NTZ,
    last_seen=_TIMESTAMP_NTZ,
    runs_seen=_LONG,
    worst_severity=_STRING,
)

ISSUES = _struct(*ISSUE_OCCURRENCES, state=_STRING)

LOAD_AUDIT_RESULTS = _struct(
    load_day=DateType(), row_count=_LONG, reasons=ArrayType(_STRING), published=_BOOLEAN
)
