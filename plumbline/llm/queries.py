"""Queries that run the corpus operators on the tables in a folder and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.chat.audit import compute_conversation_digests
from plumbline.llm.chat.windows import TokenBudget, build_chat_windows
from plumbline.llm.decontamination import find_contamination
from plumbline.llm.jaccard.join import cluster_near_duplicates
from plumbline.llm.licenses.scan import scan_licenses
from plumbline.llm.mixing.mix import MixPlan, mix_sources
from plumbline.llm.pii.detector import fit_personal_data_detector
from plumbline.llm.quality.classifier import fit_quality_classifier
from plumbline.llm.search.top_k import quantize_vector, search_top_k
from plumbline.llm.sentence_dedup import remove_repeated_sentences
from plumbline.llm.suffix_dedup.repeats import remove_repeated_bytes
from plumbline.sources.warehouse import read_parquet_table


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "documents")


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with their coverage and spans."""
    return scan_licenses(_read_documents(spark, folder)).select(
        "doc_id", "licenses", "matches"
    )


def deduplicated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen spans of three sentences or 50 words from each document."""
    docs = _read_documents(spark, folder)
    deduplicated_df = remove_repeated_sentences(
        docs, span_sentences=3, min_words=0, long_words=50
    )
    return deduplicated_df.select(
        "doc_id", "text", "n_sentences", "n_removed", "removed_spans"
    )


def formatted_conversation_digests(turns: DataFrame) -> DataFrame:
    """Compute digests of each conversation as reconstructed from 512-token windows."""
    budget = TokenBudget(tokens=512, history_turns=2, history_tokens=192)
    return compute_conversation_digests(build_chat_windows(turns, budget))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        _read_documents(spark, folder), words=4, threshold=0.85
    )


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document counts and a digest."""
    return remove_repeated_bytes(_read_documents(spark, folder), length=200).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base PII span counts and digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = _read_documents(spark, folder)
    base_spans = F.filter("pii_spans", lambda span: span["is_base"])
    pii_df = fit_personal_data_detector(docs).find(docs)
    return pii_df.select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    benchmark = read_parquet_table(spark, folder, "benchmark")
    return find_contamination(
        _read_documents(spark, folder), benchmark, window=10
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on weak labels and return each document's score and ``keep`` flag."""
    docs = _read_documents(spark, folder)
    return (
        fit_quality_classifier(docs)
        .judge(docs)
        .select("doc_id", "quality_score", "keep")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    vectors = read_parquet_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"),
        quantize_vector(F.col("embedding"), 64).alias("terms"),
    )
    neighbours_df = search_top_k(
        vectors, vectors.filter(F.col("id") % 20 == 0), k=20, exclude_own=True
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def build_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, cycling source weights 3, 1, 2 with at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), volume=1.5, max_epochs=2)


def mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(_read_documents(spark, folder)).usage()
