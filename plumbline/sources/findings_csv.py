"""Read and write findings as CSV, the interchange format for other tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.folders import Folder
from plumbline.functions.values import is_text
from plumbline.schemas import FINDINGS_AS_TEXT

# RFC 4180 with a header. Spark's defaults would trim whitespace, escape quotes with backslashes and
# drop NUL characters inside quotes.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
ROWS_PER_FILE = 500_000


def write_findings(findings: DataFrame, path: str) -> None:
    """Write findings as CSV, overwriting ``path``. Nulls and empty strings become empty fields."""
    Folder(findings.sparkSession, path).require_replaceable("csv")
    if not is_text(findings.schema["detected_at"].dataType):
        iso_time = F.translate(F.col("detected_at").cast("string"), " ", "T")
        findings = findings.withColumn("detected_at", F.concat(iso_time, F.lit("Z")))
    writer = findings.select(FINDINGS_AS_TEXT.names).write.mode("overwrite")
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_findings(spark: SparkSession, path: str) -> DataFrame:
    """Read all ten columns as strings. Empty fields become null and other values are unchanged."""
    return spark.read.schema(FINDINGS_AS_TEXT).options(**CSV_OPTIONS).csv(path)
