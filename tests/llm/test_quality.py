import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.llm.quality.classifier import fit_quality_classifier
from plumbline.sources.warehouse import read_parquet_table
from tests.comparing import assert_rows
from tests.llm.corpus import documents_df, generate_text, with_conflicting_columns

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!!" for word in words),
    lambda words: " ".join(f"#{word}$$" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(words[1:2] * len(words)),
]


def make_mixed_quality_corpus(spark, doc_ids: range):
    """Build a corpus in which every fifth document is corrupted."""
    texts = {i: generate_text(i, 40 + i % 150) for i in doc_ids}
    corrupted_texts = {
        i: TEXT_CORRUPTIONS[i // 5 % 4](texts[i].split()) for i in doc_ids if i % 5 == 0
    }
    return documents_df(spark, texts | corrupted_texts)


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_quality_classifier(
        make_mixed_quality_corpus(spark, range(600)), train_rows=400
    )


def test_classifier_generalizes_to_unseen_docs(spark, classifier):
    predictions_df = classifier.judge(
        make_mixed_quality_corpus(spark, range(1000, 1400))
    )
    assert_rows(
        predictions_df.select("doc_id", "keep"),
        [(i, i % 5 > 0) for i in range(1000, 1400)],
    )
    assert classifier.labellers.shares[0] == pytest.approx(0.8, abs=0.02)


def test_weights_are_independent_of_partitioning(spark, classifier):
    refit_model = fit_quality_classifier(
        make_mixed_quality_corpus(spark, range(600)).repartition(7), train_rows=400
    )
    assert np.array_equal(refit_model.weights, classifier.weights)


def test_accuracy_on_held_out_labels(spark, shop_folder):
    docs_df, labels_df = (
        read_parquet_table(spark, shop_folder, name) for name in ("documents", "labels")
    )
    model = fit_quality_classifier(docs_df.join(labels_df, "doc_id", "left_anti"))
    predictions_df = model.judge(docs_df.join(labels_df, "doc_id"))
    keep_rates = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.col("keep").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.08


def test_keeps_all_docs_in_clean_corpus(spark):
    docs_df = documents_df(spark, {i: generate_text(i, 1 + i) for i in range(200)})
    assert fit_quality_classifier(docs_df).drop_rejected(docs_df).count() == 200


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Hi."),
        (4, "Hi."),
        (None, generate_text(0, 200_000)),
    ]
    docs_df = with_conflicting_columns(documents_df(spark, rows))
    for train_df in (docs_df, docs_df.limit(0)):
        model = fit_quality_classifier(train_df)
        assert_rows(model.drop_rejected(docs_df), docs_df.filter("length(text) > 1"))
    assert model.judge(docs_df.limit(0)).count() == 0
