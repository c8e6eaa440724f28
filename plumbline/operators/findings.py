"""Parsing, filtering, sorting and summarising findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.times import parse_iso_timestamp, timestamp_literal
from plumbline.functions.values import is_text
from plumbline.operators.ranking import number_rows
from plumbline.schemas import COLUMN_KEY

HIGH, MEDIUM, LOW = SEVERITIES = ("HIGH", "MEDIUM", "LOW")

ISSUE_KEY = [*COLUMN_KEY, "category"]


def severity_rank(severity_col: str = "severity") -> Column:
    """Rank severities from 1 (HIGH) to 3 (LOW); null for anything but an exact match."""
    cases = (
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(SEVERITIES, start=1)
    )
    return F.expr(f"CASE {severity_col} {' '.join(cases)} END")


def empty_strings_to_null(raw_df: DataFrame) -> DataFrame:
    string_columns = [field.name for field in raw_df.schema if is_text(field.dataType)]
    return raw_df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_columns}
    )


def has_invalid_timestamp() -> Column:
    """Check whether a raw finding's ``detected_at`` is unparseable. Null or empty is allowed."""
    raw_timestamp = F.ifnull("detected_at", F.lit(""))
    return (raw_timestamp != "") & parse_iso_timestamp(raw_timestamp).isNull()


def parse_findings(raw_df: DataFrame) -> DataFrame:
    """Parse raw findings: empty strings become null and ``detected_at`` a UTC timestamp."""
    return empty_strings_to_null(raw_df).withColumn(
        "detected_at", parse_iso_timestamp(F.col("detected_at"))
    )


def parse_timestamped_findings(raw_df: DataFrame) -> DataFrame:
    """Parse raw findings and keep those with a valid ``detected_at``."""
    return parse_findings(raw_df).filter(F.isnotnull("detected_at"))


def split_latest_run(findings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split findings into those from earlier runs and those with the latest ``detected_at``."""
    detected_at = F.col("detected_at")
    latest_run_at = timestamp_literal(findings.agg(F.max(detected_at)).first()[0])
    return findings.filter(detected_at < latest_run_at), findings.filter(
        detected_at == latest_run_at
    )


def findings_by_severity(findings: DataFrame, min_severity: str = LOW) -> DataFrame:
    """Filter by a minimum severity of HIGH or MEDIUM. Any other value keeps every row."""
    if min_severity not in (HIGH, MEDIUM):
        return findings
    return findings.filter(F.col("severity").isin(HIGH, min_severity))


def severity_sort_order() -> list[Column]:
    """Return the report sort keys: severity (unknown last), then table, column and id."""
    return [
        F.asc_nulls_last(key) for key in (severity_rank(), *COLUMN_KEY, "finding_id")
    ]


def findings_report(findings: DataFrame) -> DataFrame:
    """Add a 1-based ``report_position`` that follows the report sort order."""
    numbered_df = number_rows(findings, severity_sort_order(), "report_position").rows
    return numbered_df.select("report_position", *findings.columns)


def findings_rollup(findings: DataFrame) -> DataFrame:
    """Count deduplicated findings by severity per category, table and day, and in total."""
    group_columns = ["detected_on", "table_name", "category"]
    levels = F.lit(["category", "table", "day", "total"])
    distinct_df = findings.select(
        "finding_id",
        F.col("detected_at").cast("date").alias("detected_on"),
        *group_columns[1:],
        "severity",
    ).distinct()
    # A rollup of empty input has no grand total, so add a placeholder row. It is not counted,
    # and the groups it creates are filtered out except for the total.
    placeholder_df = findings.sparkSession.range(1).select()
    severity_counts = {
        f"{severity.lower()}_count": F.count_if(F.col("severity") == severity)
        for severity in SEVERITIES
    }
    return (
        distinct_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*group_columns)
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("group_level"),
            F.count("finding_id").alias("finding_count"),
            *(count.alias(name) for name, count in severity_counts.items()),
            (F.count("finding_id") - sum(severity_counts.values())).alias(
                "other_count"
            ),
        )
        .filter((F.col("finding_count") > 0) | (F.col("group_level") == "total"))
        .select(
            "group_level",
            *group_columns,
            "finding_count",
            *severity_counts,
            "other_count",
        )
    )


def get_issue_occurrences(findings: DataFrame) -> DataFrame:
    """Return one record per issue and run, in the schema that ``merge_issues`` expects."""
    return findings.groupBy(*ISSUE_KEY, F.col("detected_at").alias("first_seen")).agg(
        F.max("detected_at").alias("last_seen"),
        F.lit(1).cast("long").alias("runs_seen"),
        _max_severity("severity").alias("worst_severity"),
    )


def merge_issues(records: DataFrame) -> DataFrame:
    """Merge records from different runs into one per issue, and assign each a state.

    The input is issue occurrences, or an earlier result plus occurrences from later runs. An issue
    is ``resolved`` if absent from the latest run, ``new`` if it appears only in that run,
    ``ongoing`` if it also appears in the previous run, and otherwise ``reopened``.
    """
    latest_runs_df = (
        records.select("last_seen").distinct().orderBy(F.desc("last_seen")).limit(2)
    )
    latest_run_at, previous_run_at, *_ = [
        row.last_seen for row in latest_runs_df.collect()
    ] + [None, None]
    state = (
        F.when(F.max("last_seen") < timestamp_literal(latest_run_at), "resolved")
        .when(F.sum("runs_seen") == 1, "new")
        .when(
            F.bool_or(F.col("last_seen") == timestamp_literal(previous_run_at)),
            "ongoing",
        )
        .otherwise("reopened")
    )
    return records.groupBy(*ISSUE_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("runs_seen").alias("runs_seen"),
        _max_severity("worst_severity").alias("worst_severity"),
        state.alias("state"),
    )


def _max_severity(severity_col: str) -> Column:
    return F.get(
        F.lit(list(SEVERITIES)), F.min(severity_rank(severity_col)).cast("int") - 1
    )
