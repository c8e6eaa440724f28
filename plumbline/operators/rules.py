"""Check suite rules and their validation against table schemas."""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Context, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.frames import Tables
from plumbline.functions.conditions import EMPTY_PCT, NULL_MULTIPLIER
from plumbline.functions.exact import as_decimal
from plumbline.functions.values import is_numeric, is_text
from plumbline.schemas import RULE_BODY, RULES

UNKNOWN_TABLE = "unknown table"

# Maps each supported rule kind to the arguments that have no default.
REQUIRED_ARGUMENTS = {
    "unique": (),
    "not_null": (),
    "null_drift": ("baseline_pct",),
    "empty_strings": (),
    "outliers": ("lower_bound", "upper_bound"),
    "orphans": ("target_table", "target_column"),
    "accepted_values": ("accepted_values",),
}


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    column_name: str
    rule_kind: str
    rule_order: int = 1
    baseline_pct: float | None = None
    threshold_multiplier: float | None = None
    max_pct: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None
    target_table: str | None = None
    target_column: str | None = None
    accepted_values: list[str] | None = None

    @property
    def limit_pct(self) -> Decimal:
        """The percentage above which a ``null_drift`` or ``empty_strings`` rule fails."""
        if self.rule_kind == "empty_strings":
            return as_decimal(EMPTY_PCT if self.max_pct is None else self.max_pct)
        override = self.threshold_multiplier
        multiplier = NULL_MULTIPLIER if override is None else override
        # With decimal traps disabled, zero times infinity is NaN, which no rate exceeds.
        return Context(traps=[]).multiply(
            as_decimal(self.baseline_pct), as_decimal(multiplier)
        )

    def defect(self, tables: Tables) -> str | None:
        """Validate the rule against the table schemas; return an error message, or None if valid."""
        if self.rule_kind not in REQUIRED_ARGUMENTS:
            return "unknown kind of rule"
        if self.table_name not in tables:
            return UNKNOWN_TABLE
        if self.column_name not in tables[self.table_name].columns:
            return "unknown column"
        for argument in REQUIRED_ARGUMENTS[self.rule_kind]:
            if getattr(self, argument) is None:
                return f"{argument} is missing"

        data_type = tables[self.table_name].schema[self.column_name].dataType
        if self.rule_kind == "outliers" and not is_numeric(data_type):
            return "column is not numeric"
        if self.rule_kind == "empty_strings" and not is_text(data_type):
            return "column is not text"
        if self.rule_kind == "orphans":
            target_df = tables.get(self.target_table)
            if target_df is None or self.target_column not in target_df.columns:
                return "unknown target"
        return None


def with_rule_ids(rules_df: DataFrame) -> DataFrame:
    """Add a ``rule_id`` hashed from each rule's content, so IDs need no manual assignment."""
    rule_json = F.to_json(F.struct(*RULE_BODY.names))
    return rules_df.select(F.xxhash64(rule_json).alias("rule_id"), *RULE_BODY.names)


def collect_rules(suite_df: DataFrame, table_names: Iterable[str]) -> list[Rule]:
    """Collect the rules for the given tables, deduplicated and sorted by ``rule_id``.

    Rules are configuration, only a few rows per column, so they are safe to collect to the driver.
    """
    rules_df = suite_df.filter(F.col("table_name").isin(list(table_names))).select(
        RULES.names
    )
    rules_by_id = {row.rule_id: Rule(*row) for row in rules_df.collect()}
    return [rules_by_id[rule_id] for rule_id in sorted(rules_by_id)]
