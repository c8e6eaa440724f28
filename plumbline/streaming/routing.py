"""Route incoming rows to a clean table or a quarantine table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.values import labels_where
from plumbline.streaming.runner import Monitor, StreamRunner


def watch_rows(
    rows: DataFrame, watch: StreamRunner, faults: Mapping[str, Column]
) -> Monitor:
    """Append each full row exactly once to ``clean`` or, with its ``reasons``, to ``quarantine``.

    ``faults`` maps each failure reason to its condition. The two tables are written by separate
    queries, so conditions must depend only on the row to keep them consistent. The returned monitor
    reads the quarantine table.
    """
    flagged_df = rows.withColumn("reasons", labels_where(faults))
    is_valid = F.size("reasons") == 0
    clean = watch.append("clean", flagged_df.filter(is_valid).drop("reasons"))
    quarantine = watch.append("quarantine", flagged_df.filter(~is_valid))
    return Monitor(clean.queries + quarantine.queries, quarantine.read)
