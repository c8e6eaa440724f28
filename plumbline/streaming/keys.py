"""Primary key and foreign key checks for streams."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.values import column
from plumbline.operators.checks import build_join_keys
from plumbline.operators.joins import lookup
from plumbline.scratch import stage
from plumbline.sources.tables import KeyedTable, PartitionedTable
from plumbline.streaming.runner import Monitor, StreamRunner

PARENT_MISSING = "parent_missing"
PARENT_LATE = "parent_late"

_KEY, _KNOWN = "_checked_value", "_is_known"


def watch_unique(
    rows: DataFrame, watch: StreamRunner, key: str, loaded_at: str
) -> Monitor:
    """Maintain a table of duplicate non-null keys, regardless of the time between occurrences."""
    duplicates_df = (
        rows.filter(column(key).isNotNull())
        .groupBy(column(key))
        .agg(
            F.count("*").alias("n_records"),
            F.min(column(loaded_at)).alias("first_loaded"),
            F.max(column(loaded_at)).alias("last_loaded"),
        )
        .filter(F.col("n_records") > 1)
    )
    return watch.upsert("repeated_keys", duplicates_df, [key], large_state=True)


def watch_orphans(
    rows: DataFrame, watch: StreamRunner, name: str, target: DataFrame, target_name: str
) -> Monitor:
    """Append the rows whose foreign key has no match in a static target table.

    The target is read once each time the query starts.
    """
    source_key, target_key = build_join_keys(rows, name, target, target_name)
    valid_keys = stage(
        target.select(target_key.alias(_KEY)).distinct().withColumn(_KNOWN, F.lit(True))
    )
    orphans = PartitionedTable(
        rows.sparkSession, watch.path("orphaned_rows"), rows.schema
    )

    def write_orphans(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = batch_df.withColumn(_KEY, source_key).filter(F.isnotnull(_KEY))
        unmatched_df = lookup(keyed_df, valid_keys, _KEY).filter(F.isnull(_KNOWN))
        # Exclude this batch's partition from compaction so that a retry can overwrite its rows.
        orphans.compact("earlier", wanted=lambda label: label != str(batch_id))
        orphans.replace_partitions(unmatched_df, label=F.lit(batch_id))

    return Monitor(
        [watch.for_each_batch("orphaned_rows", rows, "append", write_orphans)],
        orphans.read,
    )


def watch_parents(
    children: DataFrame, parents: DataFrame, watch: StreamRunner, grace: timedelta
) -> Monitor:
    """Maintain a table of child rows whose parent is missing or loaded more than ``grace`` later.

    ``children`` has a unique ``id``, ``parent_id`` and ``loaded_at``; ``parents`` has ``id`` and
    ``loaded_at``. The state holds only the earliest load time per parent ID, regardless of the
    number of children. That time can only move earlier, so valid children are not retained, and
    only stored violations are re-evaluated when their parent arrives.
    """
    children = children.filter(F.isnotnull("parent_id")).select(
        "id", "parent_id", "loaded_at"
    )
    parent_loads_df = parents.select(
        F.col("id").alias("parent_id"), "loaded_at"
    ).dropna(subset="parent_id")
    # Union in the children with a null load time so that the aggregation emits their parents.
    first_loads_df = (
        parent_loads_df.unionByName(
            children.select("parent_id"), allowMissingColumns=True
        )
        .groupBy("parent_id")
        .agg(
            F.min("loaded_at").alias("parent_loaded_at"), F.lit(True).alias("is_parent")
        )
    )

    parent_loaded_at = F.col("parent_loaded_at")
    is_late = parent_loaded_at > F.col("loaded_at") + F.lit(grace)
    violation = F.when(parent_loaded_at.isNull(), PARENT_MISSING).when(
        is_late, PARENT_LATE
    )
    output_cols = [
        *children.columns,
        parent_loaded_at,
        violation.alias("violation_type"),
    ]
    events_df = first_loads_df.unionByName(children, allowMissingColumns=True)
    path = watch.path("unmatched_rows")
    violations = KeyedTable(
        events_df.sparkSession, path, events_df.select(output_cols).schema, key=["id"]
    )

    def upsert_violations(batch_df: DataFrame, _: int) -> None:
        staged = stage(batch_df)
        batch_parents_df = staged.rows.filter("is_parent").select(
            first_loads_df.columns
        )
        batch_children_df = staged.rows.filter(F.isnull("is_parent")).select(
            children.columns
        )
        affected_df = violations.read(
            lambda rows: rows.join(batch_parents_df, "parent_id", "left_semi")
        )
        stored_df = affected_df.select(
            *children.columns, F.struct(parent_loaded_at).alias("stored")
        )
        # A retried batch may have stored its violations already; the full join avoids duplicates.
        candidates_df = stored_df.join(batch_children_df, children.columns, "full")
        is_changed = F.ifnull(
            F.col("stored") != F.struct(parent_loaded_at), violation.isNotNull()
        )
        joined_df = lookup(
            candidates_df, staged.reduced_to(batch_parents_df), "parent_id"
        )
        updates_df = joined_df.filter(F.col("is_parent") & is_changed).select(
            output_cols
        )
        violations.upsert(updates_df, withdraw=F.isnull("violation_type"))

    query = watch.for_each_batch(
        "unmatched_rows", events_df, "update", upsert_violations, large_state=True
    )
    return Monitor([query], violations.read)
