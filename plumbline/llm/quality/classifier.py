"""A quality classifier trained on weak labels.

Heuristic labellers vote on every document. Expectation-maximisation estimates their accuracies from
vote pattern counts, and the resulting soft labels train a linear model over hashed features.
Only the counts and the model weights, both of fixed size, are collected to the driver.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.common.arrays import make_struct_array
from plumbline.llm.common.documents import filter_documents, with_struct_fields
from plumbline.llm.common.label_model import LabelModel
from plumbline.llm.common.texts import Texts, make_text_udf
from plumbline.llm.quality.labellers import (
    LABELLER_FAMILIES,
    LABELLERS,
    apply_labellers,
)
from plumbline.llm.quality.scorer import (
    FEATURES_SCHEMA,
    NUM_FEATURES,
    extract_features,
    score,
    train,
)

# Use one low-quality class per labeller family. Prose passes nearly every heuristic, while
# low-quality text fails only some. With a single low-quality class, a rare category would be
# outvoted by the labellers that are estimated to be accurate on the common categories.
_PRIOR_MODEL = LabelModel(
    shares=np.array([0.8, *[0.2 / len(LABELLER_FAMILIES)] * len(LABELLER_FAMILIES)]),
    accuracies=np.array(
        [
            [0.98] * len(LABELLERS),
            *(
                [0.9 if labeller in family else 0.2 for labeller in LABELLERS]
                for family in LABELLER_FAMILIES.values()
            ),
        ]
    ),
)

# A vote pattern is encoded as a base-3 integer with one digit per labeller.
_TERNARY_PLACE_VALUES = 3 ** np.arange(len(LABELLERS))

# Target size of the training text per task.
_SHARD_BYTES = 2**23


@dataclass(frozen=True)
class QualityClassifier:
    labellers: LabelModel
    weights: np.ndarray

    def judge(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality_score`` (0 to 1) and ``keep`` (whether the score meets the threshold).

        Null texts and texts without words score 0, and long texts are not truncated. Rows are
        scored independently, so null ids and duplicate rows are allowed. Other columns pass through
        unless an output column overwrites them. Empty input returns an empty DataFrame.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict(texts: Texts) -> pa.StructArray:
            scores = score(texts, broadcast_weights.value)
            return make_struct_array(quality_score=scores, keep=scores >= threshold)

        return with_struct_fields(
            docs, make_text_udf(predict, "quality_score double, keep boolean")("text")
        )

    def drop_rejected(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that ``judge`` marks as ``keep``, with their columns unchanged."""
        return filter_documents(
            docs, lambda df: self.judge(df, threshold), F.col("keep")
        )


def fit_quality_classifier(
    docs: DataFrame, train_rows: int = 20_000
) -> QualityClassifier:
    """Fit the label model on all documents and train the scorer on about ``train_rows`` of them.

    Training rows are sampled by a hash of id and text, so the result is deterministic. Duplicate
    rows all count towards the label model but are deduplicated for training. Null and empty texts
    are ignored. With no training data, the classifier keeps every text with at least one word.
    """
    texts = docs.filter(F.octet_length("text") > 0).select("doc_id", "text")
    pattern_udf = make_text_udf(
        lambda chunk: pa.array((apply_labellers(chunk) + 1) @ _TERNARY_PLACE_VALUES),
        "bigint",
    )
    pattern_stats = (
        texts.select(
            pattern_udf("text").alias("pattern"), F.octet_length("text").alias("size")
        )
        .groupBy("pattern")
        .agg(F.count("*"), F.sum("size"))
    )
    patterns, counts, sizes = (
        np.array(sorted(pattern_stats.collect()), np.int64).reshape(-1, 3).T
    )
    label_model = _PRIOR_MODEL.fitted(
        patterns[:, None] // _TERNARY_PLACE_VALUES % 3 - 1, counts
    )

    sample_fraction = min(train_rows / max(int(counts.sum()), 1), 1)
    num_shards = max(math.ceil(sample_fraction * sizes.sum() / _SHARD_BYTES), 1)
    hashed_df = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    sample_df = hashed_df.filter(
        F.col("draw") / 2.0**64 + 0.5 <= sample_fraction
    ).dropDuplicates(["draw"])
    return QualityClassifier(
        label_model, _train_averaged_weights(sample_df, label_model, num_shards)
    )


def _train_averaged_weights(
    sample_df: DataFrame, label_model: LabelModel, num_shards: int
) -> np.ndarray:
    """Train one scorer per shard of the sample in parallel and average their weights."""

    def build_examples(texts: Texts) -> pa.StructArray:
        return make_struct_array(
            label=label_model.posterior(apply_labellers(texts)),
            features=extract_features(texts),
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        feature_indices, weights = train(
            shard["features"].combine_chunks(), shard["label"].to_numpy()
        )
        return pa.table({"slot": feature_indices, "weight": weights})

    example = make_text_udf(
        build_examples, f"label double, features {FEATURES_SCHEMA}"
    )("text")
    weight_sums = (
        sample_df.select("draw", F.inline(F.array(example)))
        .withColumn("shard", F.pmod("draw", F.lit(num_shards)))
        .repartition(2 * num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "slot bigint, weight double")
        .groupBy("slot")
        # Sum as decimals so the result does not depend on aggregation order.
        .agg(
            F.sum(F.col("weight").cast("decimal(16, 8)"))
            .cast("double")
            .alias("weight"),
            F.count("*").alias("shards"),
        )
        .toArrow()
    )
    weights = np.zeros(NUM_FEATURES, np.float32)
    num_trained_shards = weight_sums["shards"].to_numpy().max(initial=1)
    weights[weight_sums["slot"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_trained_shards
    )
    return weights
