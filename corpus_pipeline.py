"""Build a training set from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of name, and read only ``doc_id``,
``text`` and ``source``, all of which are nullable. Text is never truncated, and empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.frames import select_columns
from plumbline.llm.decontamination import drop_contaminated
from plumbline.llm.jaccard.join import drop_near_duplicates
from plumbline.llm.pii.detector import fit_personal_data_detector
from plumbline.llm.quality.classifier import fit_quality_classifier
from plumbline.llm.queries import build_training_mix
from plumbline.scratch import short_lived_shuffles, stage_result
from plumbline.sources.warehouse import read_parquet_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs``, then drop rejected documents and those with no words.

    Duplicate rows all get the same prediction.
    """
    return fit_quality_classifier(docs).drop_rejected(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest ID in each cluster.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Duplicate rows
    collapse to one. Documents with no words never match and are all kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_parquet_table(spark, sf_dir, "benchmark"), window=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in every row and recompute ``n_chars``. Null text stays null."""
    redacted_df = fit_personal_data_detector(docs).redact(docs)
    with_length_df = redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return select_columns(with_length_df, docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training blocks.

    The output columns are ``shard``, ``slot``, ``source``, ``doc_ids``, ``n_words`` and ``text``.
    Duplicate rows are packed too. Documents with no words are omitted.
    """
    return (
        build_training_mix(docs)
        .blocks()
        .select(
            *("shard", "slot", "source", "doc_ids"),
            F.size("tokens").alias("n_words"),
            F.array_join("tokens", " ").alias("text"),
        )
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed to shared storage as Parquet and read back by the next
    stage, so losing an executor reruns only that executor's tasks. Each checkpoint is deleted once
    the next one is complete.
    """
    docs = read_parquet_table(spark, sf_dir, "documents")
    checkpoint = None
    with short_lived_shuffles(spark):
        for _, stage_fn in STAGES:
            previous, checkpoint = checkpoint, stage_result(
                partial(stage_fn, spark, docs, sf_dir)
            )
            docs = checkpoint.rows
            if previous:
                previous.folder.remove()
    return docs
