"""Read and write check suites as JSON Lines, for manual editing and version control."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.folders import Folder, TemporaryFolder
from plumbline.operators.rules import with_rule_ids
from plumbline.schemas import COLUMN_KEY, RULE_BODY
from plumbline.scratch import new_scratch_path

_SORT_COLUMNS = [*COLUMN_KEY, "rule_order"]


def write_suite(rules_df: DataFrame, path: str) -> None:
    """Overwrite the suite with one JSON line per rule, sorted by table and column.

    Unused (null) rule arguments are omitted, so a changed rule produces a short one-line diff.
    """
    Folder(rules_df.sparkSession, path).require_replaceable("json")
    sorted_df = rules_df.select(RULE_BODY.names).orderBy(_SORT_COLUMNS)
    sorted_df.write.mode("overwrite").json(path, ignoreNullFields=True)


def export_suite(rules_df: DataFrame, path: str) -> None:
    """Write the suite as a single file at exactly ``path``, so it can be committed and diffed."""
    spark = rules_df.sparkSession
    temp_dir = TemporaryFolder(spark, new_scratch_path(spark, "suite"))
    sorted_df = (
        rules_df.select(RULE_BODY.names)
        .repartition(1)
        .sortWithinPartitions(_SORT_COLUMNS)
    )
    sorted_df.write.mode("append").json(temp_dir.path, ignoreNullFields=True)
    temp_dir.copy_file(*temp_dir.find("part-*"), path)
    temp_dir.remove()


def read_suite(spark: SparkSession, path: str) -> DataFrame:
    """Read a suite, failing on malformed lines because skipping one would silently drop a check."""
    return with_rule_ids(spark.read.json(path, schema=RULE_BODY, mode="FAILFAST"))
