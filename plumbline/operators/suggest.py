"""Generate data quality rules from a rich profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.functions.conditions import EMPTY_PCT, NULL_MULTIPLIER
from plumbline.functions.exact import exact_pct, iqr_bounds
from plumbline.functions.values import null_to_false, make_typed_struct
from plumbline.operators.rules import with_rule_ids
from plumbline.operators.runs import get_latest_runs, with_baseline
from plumbline.schemas import COLUMN_KEY, RULE_ARGUMENTS, RULES

# A column is categorical if its distinct count is at most MAX_CATEGORY_VALUES and below
# MAX_CATEGORY_PCT percent of its row count.
MAX_CATEGORY_VALUES = 20
MAX_CATEGORY_PCT = 5

RULE_KEY = [*COLUMN_KEY, "rule_kind"]
_KIND_AND_ARGUMENTS = StructType([RULES["rule_kind"], *RULE_ARGUMENTS])


def is_key() -> Column:
    """Check whether a rich profile row describes a primary key or a unique, non-null column."""
    return null_to_false(
        F.col("is_primary_key") | (F.col("is_unique") & (F.col("null_count") == 0))
    )


def _build_rule(rule_kind: str, condition: Column, **arguments: Column) -> Column:
    return F.when(
        condition,
        make_typed_struct(_KIND_AND_ARGUMENTS, rule_kind=rule_kind, **arguments),
    )


def suggest_rules(
    profile: DataFrame, baseline: DataFrame | None = None, sort_values: bool = False
) -> DataFrame:
    """Suggest rules for each column based on its profile, returning one row per rule.

    Declared or inferred keys get only ``unique`` and ``not_null`` rules. Other columns get
    whichever of these apply: no nulls, a null rate within a multiple of the baseline, an
    empty-string limit based on twice the current rate, IQR outlier bounds, referential integrity
    and, for categorical columns, accepted values. Accepted values are ordered by descending
    frequency. Set ``sort_values`` for lexicographic order, which is stable as counts change.
    """
    empty_pct = exact_pct(F.col("empty_string_pct"))
    lower, upper = iqr_bounds(F.col("p25"), F.col("p75"))
    target_table = F.col("fk_target_table")
    target_column = F.col("fk_target_column")
    values = F.array_compact("most_common_values.value")
    is_categorical = (
        F.col("distinct_count").between(1, MAX_CATEGORY_VALUES)
        & (F.col("distinct_pct") < MAX_CATEGORY_PCT)
        & ~F.col("is_unique")
    )

    key_rules = F.array(
        _build_rule("unique", F.lit(True)), _build_rule("not_null", F.lit(True))
    )
    non_key_rules = F.array(
        _build_rule("not_null", (F.col("null_count") == 0) & (F.col("row_count") > 0)),
        _build_rule(
            "null_drift",
            (F.col("null_pct") > 0) & (F.col("baseline_null_pct") > 0),
            baseline_pct=F.col("baseline_null_pct"),
            threshold_multiplier=F.lit(NULL_MULTIPLIER),
        ),
        _build_rule(
            "empty_strings",
            empty_pct > 0,
            max_pct=F.greatest(F.bround(empty_pct * 2), F.lit(EMPTY_PCT)),
        ),
        _build_rule(
            "outliers", lower.isNotNull(), lower_bound=lower, upper_bound=upper
        ),
        _build_rule(
            "orphans",
            F.col("is_foreign_key") & (target_table != "") & (target_column != ""),
            target_table=target_table,
            target_column=target_column,
        ),
        _build_rule(
            "accepted_values",
            is_categorical & (F.size(values) > 0),
            accepted_values=F.sort_array(values) if sort_values else values,
        ),
    )
    rules = F.array_compact(F.when(is_key(), key_rules).otherwise(non_key_rules))

    baseline_df = profile.limit(0) if baseline is None else baseline
    return with_rule_ids(
        with_baseline(profile, baseline_df.select(*COLUMN_KEY, "null_pct"), "left")
        .select(*COLUMN_KEY, F.posexplode(rules).alias("position", "rule"))
        .select(*COLUMN_KEY, (F.col("position") + 1).alias("rule_order"), "rule.*")
    )


def diff_suites(old_suite: DataFrame, new_suite: DataFrame) -> DataFrame:
    """Return the added, removed and changed rules. Accepted values are compared as sets."""

    def select_arguments(suite: DataFrame, alias: str) -> DataFrame:
        normalized_values = F.sort_array(F.array_distinct("accepted_values"))
        normalized_df = suite.withColumn("accepted_values", normalized_values)
        return normalized_df.select(
            *RULE_KEY, F.struct(*RULE_ARGUMENTS.names).alias(alias)
        )

    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        select_arguments(old_suite, "old")
        .join(select_arguments(new_suite, "new"), RULE_KEY, "full")
        .filter(~F.equal_null("old", "new"))
        .select(*RULE_KEY, change_type.alias("change_type"))
    )


def suite_changes(profiles: DataFrame) -> DataFrame:
    """Return the rule changes that regenerating the suite from the latest profile would make."""
    latest_df, previous_df, previous_baseline_df = (
        run.rows for run in get_latest_runs(profiles, 3)
    )
    return diff_suites(
        suggest_rules(previous_df, previous_baseline_df),
        suggest_rules(latest_df, previous_df),
    )
