"""Find the rows and values that fail a suite's rules."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.frames import (
    Tables,
    explode_non_null_structs,
    create_empty_df,
    union_all,
)
from plumbline.functions.conditions import is_below, is_rate_above
from plumbline.functions.exact import percent
from plumbline.functions.values import column, make_typed_struct, to_canonical_string
from plumbline.operators.checks import check_orphans
from plumbline.operators.rules import Rule
from plumbline.operators.suite import (
    RATE_KINDS,
    ROW_KINDS,
    VALUE_KINDS,
    get_rule_value_frequencies,
    get_rate_aggregates,
    row_fails,
    run_in_groups,
    value_fails,
    with_rule_errors,
)
from plumbline.schemas import RULE_FAILURES
from plumbline.scratch import stage, union_in_batches

_RULE_COLUMNS = RULE_FAILURES.names[:4]


def find_failures(
    suite: DataFrame, tables: Tables, row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return one row per failure counted by ``evaluate_suite``, and the rules that could not run.

    Row failures are identified by the table's integer ``row_id`` column, if present. Value failures
    include the value's row count, and rate failures include the threshold that was exceeded.
    """
    group_dfs, errors = run_in_groups(
        suite, tables, partial(_find_group_failures, row_id=row_id)
    )
    failures_df = union_in_batches(
        [create_empty_df(suite.sparkSession, RULE_FAILURES), *group_dfs]
    )
    errors_df = with_rule_errors(suite, tables, errors).filter(F.isnotnull("defect"))
    return failures_df, errors_df.select(*_RULE_COLUMNS, "defect")


def _find_group_failures(rules: list[Rule], tables: Tables, row_id: str) -> DataFrame:
    table = tables[rules[0].table_name]
    failure_dfs = [
        _find_orphan_failures(rule, tables)
        for rule in rules
        if rule.rule_kind == "orphans"
    ]
    if row_rules := [rule for rule in rules if rule.rule_kind in ROW_KINDS]:
        failure_dfs.append(_find_row_failures(row_rules, table, row_id))
    if rate_rules := [rule for rule in rules if rule.rule_kind in RATE_KINDS]:
        failure_dfs.append(_find_rate_failures(rate_rules, table))
    if value_rules := [rule for rule in rules if rule.rule_kind in VALUE_KINDS]:
        failure_dfs.append(_find_value_failures(value_rules, table))
    return stage(union_all(failure_dfs)).rows


def _build_failure_record(rule: Rule, **details: Column | float) -> Column:
    return make_typed_struct(
        RULE_FAILURES,
        **{name: getattr(rule, name) for name in _RULE_COLUMNS},
        **details,
    )


def _find_row_failures(rules: list[Rule], table: DataFrame, row_id: str) -> DataFrame:
    def build_failure(rule: Rule) -> Column:
        details = (
            {"row_id": column(row_id).try_cast("bigint")}
            if row_id in table.columns
            else {}
        )
        if rule.rule_kind == "outliers":
            value = column(rule.column_name)
            violation_type = F.when(
                is_below(value, rule.lower_bound), "below_lower_bound"
            )
            details.update(
                outlier_value=value,
                violation_type=violation_type.otherwise("above_upper_bound"),
            )
        return F.when(
            row_fails(rule), _build_failure_record(rule, n_records=1, **details)
        )

    return explode_non_null_structs(table, [], [build_failure(rule) for rule in rules])


def _find_rate_failures(rules: list[Rule], table: DataFrame) -> DataFrame:
    def build_failure(rule: Rule) -> Column:
        numerator, denominator = get_rate_aggregates(rule)
        rates = {
            "observed_pct": percent(numerator, denominator),
            "limit_pct": float(rule.limit_pct),
        }
        exceeds_limit = is_rate_above(numerator, denominator, rule.limit_pct)
        return F.when(
            exceeds_limit, _build_failure_record(rule, n_records=numerator, **rates)
        )

    failures = F.array_compact(F.array(*map(build_failure, rules))).alias("found")
    return table.agg(failures).select(F.inline("found"))


def _find_value_failures(rules: list[Rule], table: DataFrame) -> DataFrame:
    details = {"failing_value": F.col("value"), "n_records": F.col("n_records")}
    failures = [
        F.when(value_fails(rule), _build_failure_record(rule, **details))
        for rule in rules
    ]
    return explode_non_null_structs(
        get_rule_value_frequencies(rules, table), [], failures
    )


def _find_orphan_failures(rule: Rule, tables: Tables) -> DataFrame:
    source_df = tables[rule.table_name]
    target_df = tables[rule.target_table]
    orphans_df = check_orphans(
        source_df, rule.column_name, target_df, rule.target_column
    )
    value = to_canonical_string(
        F.col("orphaned_value"), orphans_df.schema["orphaned_value"].dataType
    )
    failure = _build_failure_record(
        rule, failing_value=value, n_records=F.col("orphaned_count")
    )
    return explode_non_null_structs(orphans_df, [], [failure])
