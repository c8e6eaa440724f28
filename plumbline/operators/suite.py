"""Run a check suite, sharing scans between rules where possible and isolating errors."""

import logging
from collections import defaultdict
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.frames import Tables, create_local_df, select_columns, get_spark_session
from plumbline.functions.conditions import (
    is_out_of_bounds,
    is_rate_above,
    is_unaccepted_value,
)
from plumbline.functions.values import column, null_to_false
from plumbline.operators.frequencies import with_column_metadata, value_frequencies
from plumbline.operators.keys import audit_keys
from plumbline.operators.rules import UNKNOWN_TABLE, Rule, collect_rules
from plumbline.relations import ForeignKey, Relation
from plumbline.schemas import COLUMN_KEY, FREQUENCIES
from plumbline.threads import parallel_map

log = logging.getLogger(__name__)

PASS, FAIL, ERROR = "pass", "fail", "error"
UNREADABLE_DATA = "the data could not be read"

ROW_KINDS = ("not_null", "outliers")
RATE_KINDS = ("null_drift", "empty_strings")
VALUE_KINDS = ("unique", "accepted_values")

_MAX_CONCURRENT_JOBS = 16


def evaluate_suite(suite: DataFrame, tables: Tables) -> DataFrame:
    """Evaluate each rule and return its ``failures`` count and ``status``.

    ``failures`` counts rows for ``not_null`` and ``outliers``, and distinct values for ``unique``,
    ``accepted_values`` and ``orphans``. It is 0 or 1 for the two rate rules. A rule that is invalid
    for the given tables, or whose data cannot be read, gets the status ``error`` with the reason in
    ``defect``. The remaining rules still run.
    """
    group_counts, errors = run_in_groups(suite, tables, _count_failures)
    counts = [pair for group in group_counts for pair in group.items()]
    counts_df = create_local_df(
        suite.sparkSession, counts, "rule_id bigint, failures bigint"
    )
    failures = F.col("failures")
    return with_rule_errors(
        suite.join(counts_df, "rule_id", "left"), tables, errors
    ).select(
        *("rule_id", *COLUMN_KEY, "rule_kind", failures),
        F.when(failures == 0, PASS)
        .when(failures > 0, FAIL)
        .otherwise(ERROR)
        .alias("status"),
        "defect",
    )


def run_in_groups[Result](
    suite: DataFrame,
    tables: Tables,
    evaluate_group: Callable[[list[Rule], Tables], Result],
) -> tuple[list[Result], dict[int, str]]:
    """Apply ``evaluate_group`` to each rule group and return the results and the errors by rule ID.

    Each group runs as one Spark job and contains a table's row and rate rules, a table's value
    rules, or all orphan rules that reference the same target column.
    """
    errors, groups = {}, defaultdict(list)
    for rule in collect_rules(suite, tables):
        if error := rule.defect(tables):
            errors[rule.rule_id] = error
        elif rule.rule_kind == "orphans":
            groups[rule.target_table, rule.target_column].append(rule)
        else:
            groups[rule.table_name, rule.rule_kind in VALUE_KINDS].append(rule)

    def run_group(rules: list[Rule]) -> list[Result]:
        table_names = sorted({rule.table_name for rule in rules})
        try:
            return [evaluate_group(rules, tables)]
        except (PySparkException, Py4JJavaError):
            log.exception("rules on %s could not be run", ", ".join(table_names))
        if len(table_names) == 1:
            errors.update({rule.rule_id: UNREADABLE_DATA for rule in rules})
            return []
        rules_by_table = (
            [rule for rule in rules if rule.table_name == name] for name in table_names
        )
        return [
            result
            for table_rules in rules_by_table
            for result in run_group(table_rules)
        ]

    group_results = parallel_map(
        suite.sparkSession, run_group, groups.values(), _MAX_CONCURRENT_JOBS
    )
    return [result for results in group_results for result in results], errors


def with_rule_errors(
    suite: DataFrame, tables: Tables, errors: dict[int, str]
) -> DataFrame:
    """Add a ``defect`` column with each rule's error message, or null if the rule ran."""
    errors_df = create_local_df(
        suite.sparkSession, errors.items(), "rule_id bigint, defect string"
    )
    is_known_table = F.col("table_name").isin(list(tables))
    error = F.when(is_known_table, F.col("defect")).otherwise(UNKNOWN_TABLE)
    return suite.join(errors_df, "rule_id", "left").withColumn("defect", error)


def row_fails(rule: Rule) -> Column:
    value = column(rule.column_name)
    if rule.rule_kind == "not_null":
        return value.isNull()
    return is_out_of_bounds(value, rule.lower_bound, rule.upper_bound)


def get_rate_aggregates(rule: Rule) -> tuple[Column, Column]:
    """Return the numerator and denominator aggregates for a rate rule."""
    value = column(rule.column_name)
    if rule.rule_kind == "null_drift":
        return F.count("*") - F.count(value), F.count("*")
    return F.count_if(value == ""), F.count(value)


def get_rule_value_frequencies(rules: list[Rule], table: DataFrame) -> DataFrame:
    """Return value frequencies for the rules' columns, for use with ``value_fails``."""
    projected_tables = {
        "": select_columns(table, sorted({rule.column_name for rule in rules}))
    }
    return with_column_metadata(value_frequencies(projected_tables), projected_tables)


def value_fails(rule: Rule) -> Column:
    if rule.rule_kind == "unique":
        is_failure = ~F.col("is_null") & (F.col("n_records") > 1)
    else:
        is_failure = is_unaccepted_value(
            F.col("value"), FREQUENCIES["value"].dataType, rule.accepted_values
        )
    return (F.col("column_name") == rule.column_name) & is_failure


def _count_failures(rules: list[Rule], tables: Tables) -> dict[int, int]:
    rule_kind = rules[0].rule_kind
    table = tables[rules[0].table_name]
    if rule_kind == "orphans":
        return _count_orphans(rules, tables)

    def build_failure_count(rule: Rule) -> Column:
        if rule.rule_kind in RATE_KINDS:
            return null_to_false(
                is_rate_above(*get_rate_aggregates(rule), rule.limit_pct)
            ).cast("bigint")
        return F.count_if(
            row_fails(rule) if rule.rule_kind in ROW_KINDS else value_fails(rule)
        )

    input_df = (
        get_rule_value_frequencies(rules, table) if rule_kind in VALUE_KINDS else table
    )
    (counts,) = input_df.agg(*map(build_failure_count, rules)).collect()
    return dict(zip((rule.rule_id for rule in rules), counts, strict=True))


def _count_orphans(rules: list[Rule], tables: Tables) -> dict[int, int]:
    relations = [
        Relation(
            r.table_name,
            None,
            (ForeignKey(r.column_name, r.target_table, r.target_column),),
        )
        for r in rules
    ]
    audit_rows = audit_keys(get_spark_session(tables), relations, tables.get).collect()
    orphan_counts = {
        (row.table_name, row.column_name): row.bad_values for row in audit_rows
    }
    return {
        rule.rule_id: orphan_counts[rule.table_name, rule.column_name] for rule in rules
    }
