"""Annotate rows with the validation rules they violate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.frames import Tables
from plumbline.functions.conditions import is_out_of_bounds, is_unaccepted_value
from plumbline.functions.values import column, to_comparable, labels_where, quoted
from plumbline.operators.checks import check_orphans, check_unique, build_join_keys
from plumbline.operators.joins import lookup
from plumbline.operators.rules import Rule, collect_rules
from plumbline.scratch import stage

_KEY = "_checked_value"


def with_failure_reasons(name: str, tables: Tables, suite_df: DataFrame) -> DataFrame:
    """Add ``reasons``, a sorted array of violated rules as ``column:kind``, to the named table.

    Skips rate-based rules, which do not apply to individual rows, and rules that are invalid for
    these tables. Duplicate and orphaned values are detected from the checked column alone; full
    rows are shuffled only if there are too many such values to broadcast.
    """
    source_df = flagged_df = tables[name]
    violations: dict[str, Column] = {}
    for index, rule in enumerate(collect_rules(suite_df, [name])):
        if rule.defect(tables):
            continue
        value = column(rule.column_name)
        data_type = source_df.schema[rule.column_name].dataType
        if rule.rule_kind == "not_null":
            is_invalid = value.isNull()
        elif rule.rule_kind == "outliers":
            is_invalid = is_out_of_bounds(value, rule.lower_bound, rule.upper_bound)
        elif rule.rule_kind == "accepted_values":
            is_invalid = is_unaccepted_value(value, data_type, rule.accepted_values)
        elif rule.rule_kind in ("unique", "orphans"):
            flagged_df = _flag_invalid_values(
                flagged_df, rule, tables, f"_breaks_{index}"
            )
            is_invalid = F.col(f"_breaks_{index}")
        else:
            continue
        reason = f"{rule.column_name}:{rule.rule_kind}"
        violations[reason] = (
            violations[reason] | is_invalid if reason in violations else is_invalid
        )

    reasons = labels_where(
        {reason: violations[reason] for reason in sorted(violations)}
    )
    return flagged_df.select(*map(quoted, source_df.columns), reasons.alias("reasons"))


def _flag_invalid_values(
    df: DataFrame, rule: Rule, tables: Tables, flag_column: str
) -> DataFrame:
    source_df = tables[rule.table_name]
    column_name = rule.column_name
    if rule.rule_kind == "unique":
        join_key = to_comparable(
            column(column_name), source_df.schema[column_name].dataType
        )
        invalid_df = check_unique(source_df, column_name).select(
            F.col("unique_field").alias(_KEY)
        )
    else:
        relationship = (
            source_df,
            column_name,
            tables[rule.target_table],
            rule.target_column,
        )
        join_key, _ = build_join_keys(*relationship)
        invalid_df = check_orphans(*relationship).select(
            F.col("orphaned_value").alias(_KEY)
        )
    staged_flags = stage(invalid_df.withColumn(flag_column, F.lit(True)))
    keys_df = source_df.select(join_key.alias(_KEY))
    return lookup(df.withColumn(_KEY, join_key), staged_flags, _KEY, keys_df).drop(_KEY)
