"""Turning failed checks into findings with a category, a severity and a stable id."""

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.frames import (
    Tables,
    emit,
    empty_frame,
    for_each_table,
    session_of,
    union_all,
)
from plumbline.functions.conditions import (
    DEFAULT_THRESHOLDS,
    STALE_HOURS,
    Thresholds,
    null_growth,
    null_spike,
    volume_change,
    volume_moved,
)
from plumbline.functions.exact import exact_pct, percent
from plumbline.functions.times import time_literal
from plumbline.functions.values import record_of, sentence
from plumbline.operators.checks import check_orphans, data_freshness, detect_patterns
from plumbline.operators.drift import (
    COLUMN_ADDED,
    COLUMN_REMOVED,
    TYPE_CHANGED,
    both,
    is_all_null,
    mostly_empty,
    paired_row_counts,
    schema_change,
)
from plumbline.operators.findings import HIGH, LOW, MEDIUM
from plumbline.operators.outliers import outlier_scan
from plumbline.operators.runs import Run, newest_runs, with_baseline
from plumbline.operators.tallies import non_null_count
from plumbline.relations import Relation
from plumbline.schemas import COLUMN_KEY, FINDING_BODY, FINDINGS
from plumbline.scratch import union_of_many

# A null rate that grew this many times is a HIGH finding.
SEVERE_NULL_GROWTH = 10

# The severity and message of each change of schema.
_SCHEMA_CHANGES = {
    COLUMN_REMOVED: (HIGH, "The column is gone"),
    TYPE_CHANGED: (HIGH, "The column has another type"),
    COLUMN_ADDED: (LOW, "The column is new"),
}


def _finding(holds: Column, **fields: Column | str) -> Column:
    return F.when(holds, record_of(FINDING_BODY[len(COLUMN_KEY) :], **fields))


def detect_findings(
    history: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The findings of the newest run, detected at that run's time."""
    current, baseline = newest_runs(history, 2)
    return findings_table(profile_findings(current, baseline, limits), current.at)


def findings_table(findings: DataFrame, detected_at: datetime | None) -> DataFrame:
    """Add the run's time and an id. The id hashes what was found, so a rerun gives the same one."""
    identity = F.to_json(
        F.array(*COLUMN_KEY, "category", "message", F.lit(str(detected_at)))
    )
    stamps = {
        "finding_id": F.sha2(identity, 256),
        "detected_at": time_literal(detected_at),
    }
    return findings.withColumns(stamps).select(FINDINGS.names)


def profile_findings(current: Run, baseline: Run, limits: Thresholds) -> DataFrame:
    """What two profiles show: changes of schema and volume, nulls and empty strings."""
    columns = with_baseline(current.rows, baseline.rows, "full")
    candidates = _content_findings(limits) + (_schema_findings() if baseline.at else [])
    volume = emit(
        paired_row_counts(current, baseline), ["table_name"], [_volume_finding(limits)]
    )
    return emit(columns, COLUMN_KEY, candidates).unionByName(
        volume, allowMissingColumns=True
    )


def _schema_findings() -> list[Column]:
    (data_type, baseline_type), found = both("data_type"), schema_change()
    return [
        _finding(
            found == change,
            category="schema_change",
            severity=severity,
            message=message,
            detail=change,
            current_value=data_type,
            baseline_value=baseline_type,
        )
        for change, (severity, message) in _SCHEMA_CHANGES.items()
    ]


def _content_findings(limits: Thresholds) -> list[Column]:
    nulls, baseline_nulls = map(exact_pct, both("null_pct"))
    empties = F.col("empty_string_count")
    return [
        _finding(
            null_spike(*both("null_pct"), limits.null_multiplier),
            category="null_anomaly",
            severity=F.when(
                nulls >= baseline_nulls * SEVERE_NULL_GROWTH, HIGH
            ).otherwise(MEDIUM),
            message=sentence(
                "Nulls are %s times as common", null_growth(nulls, baseline_nulls)
            ),
            detail=f"Up to {limits.null_multiplier} times the baseline rate is allowed",
            current_value=nulls,
            baseline_value=baseline_nulls,
        ),
        _finding(
            mostly_empty(limits.empty_pct),
            category="empty_strings",
            severity=MEDIUM,
            message=sentence(
                "%s of %s values are empty strings", empties, non_null_count()
            ),
            detail=f"Up to {limits.empty_pct}% is allowed",
            current_value=percent(empties, non_null_count()),
        ),
        _finding(
            is_all_null(),
            category="all_null",
            severity=LOW,
            message="The column holds only nulls",
            detail="The table has rows, but none has a value here",
            current_value=F.col("null_count"),
        ),
    ]


def _volume_finding(limits: Thresholds) -> Column:
    rows, baseline_rows = both("row_count")
    return _finding(
        volume_moved(rows, baseline_rows, limits.row_change_pct),
        category="row_count",
        severity=MEDIUM,
        message=sentence(
            "The table's size moved by %s%%", volume_change(rows, baseline_rows)
        ),
        detail=f"Up to {limits.row_change_pct}% either way is allowed",
        current_value=rows,
        baseline_value=baseline_rows,
    )


def value_findings(
    tables: Tables, as_of: datetime, max_hours: int = STALE_HOURS
) -> DataFrame:
    """What only the values themselves show: outliers, malformed text and stale dates."""
    if not tables:
        return empty_frame(session_of(tables), FINDING_BODY)
    beyond = F.col("below_count") + F.col("above_count")
    malformed = F.col("violation_count")
    outliers = _finding(
        beyond > 0,
        category="outliers",
        severity=LOW,
        message=sentence(
            "%s of %s values are far from the rest", beyond, F.col("value_count")
        ),
        detail=F.format_string(
            "Expected from %.2f to %.2f", "lower_bound", "upper_bound"
        ),
        current_value=beyond,
    )
    pattern = _finding(
        malformed > 0,
        category="pattern",
        severity=LOW,
        message=sentence("%s values are not a valid %s", malformed, F.col("pattern")),
        detail=sentence(
            "The format fits %s%% of the filled values", F.col("match_pct")
        ),
        current_value=malformed,
    )
    stale = _finding(
        F.lit(True),
        category="freshness",
        severity=MEDIUM,
        message=sentence("Nothing is newer than %s", F.col("newest_value")),
        detail=f"Up to {max_hours} hours are allowed",
        current_value=F.col("hours_since"),
    )
    checks = [
        (outlier_scan(tables), outliers),
        (for_each_table(tables, detect_patterns), pattern),
        (
            for_each_table(
                tables, partial(data_freshness, as_of=as_of, max_hours=max_hours)
            ),
            stale,
        ),
    ]
    return union_all(
        emit(failures, COLUMN_KEY, [finding]) for failures, finding in checks
    )


def foreign_key_findings(
    tables: Tables,
    relations: Iterable[Relation],
    read_target: Callable[[str], DataFrame],
) -> DataFrame:
    """One finding per declared foreign key of the tables that has rows pointing nowhere."""
    parts = [empty_frame(session_of(tables), FINDING_BODY)]
    keys = [
        (r.name, key) for r in relations if r.name in tables for key in r.foreign_keys
    ]
    for name, key in keys:
        target = read_target(key.target_table)
        totals = check_orphans(tables[name], key.column, target, key.target_column).agg(
            F.lit(name).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            F.count("*").alias("values"),
            F.sum("orphaned_count").alias("rows"),
        )
        finding = _finding(
            F.col("values") > 0,
            category="fk_mismatch",
            severity=HIGH,
            message=f"Some rows have no match in {key.target_table}.{key.target_column}",
            detail=sentence("%s different values are missing there", F.col("values")),
            current_value=F.col("rows"),
        )
        parts.append(emit(totals, COLUMN_KEY, [finding]))
    return union_of_many(parts)
