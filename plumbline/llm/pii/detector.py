"""Train PII span classifiers on labeller votes and apply them to documents.

The first pass counts distinct feature vectors (votes and regex features) across the corpus.
Expectation-maximisation uses those counts to estimate labeller accuracies and a soft label per
vector, on which a logistic regression is trained for each entity type. The second pass scores each
row independently. Only the counts are shuffled and collected, and the number of distinct vectors
is bounded by the set of labellers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.values import array_literal, make_struct
from plumbline.llm.common.documents import with_struct_fields
from plumbline.llm.common.expressions import let, prefix_sums
from plumbline.llm.common.label_model import LabelModel, sigmoid
from plumbline.llm.pii.kinds import ENTITY_TYPES, EntityType
from plumbline.llm.pii.masking import mask_spans

# Classifier features in addition to the votes, as (candidate field, regex) pairs.
_FEATURE_PATTERNS = (
    ("value", r"\A.{16}"),
    ("value", r"[ .-]"),
    ("before", r"""[:=]\s?["']?\z"""),
)

_CONTEXT_CHARS = 40
_INITIAL_ACCURACY = 0.8
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier for one entity type, with learned labeller accuracies and feature weights."""

    kind: EntityType
    reliabilities: dict[str, float]
    weights: list[float]

    def spans(self, text: Column, threshold: float) -> Column:
        def score_candidate(candidate: Column, end: Column) -> Column:
            weights = array_literal(self.weights, "array<double>")
            terms = F.zip_with(
                _extract_features(self.kind, candidate), weights, lambda x, w: x * w
            )
            logit = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
            value = candidate["value"]
            return make_struct(
                kind=F.lit(self.kind.name),
                start=end - F.length(value),
                end=end,
                is_base=(
                    self.kind.is_certain(value)
                    if self.kind.is_certain
                    else F.lit(False)
                ),
                score=1 / (1 + F.exp(-logit)),
            )

        def build_spans(candidates: Column) -> Column:
            return let(
                prefix_sums(candidates["advance"]),
                lambda ends: F.transform(
                    candidates,
                    lambda candidate, i: score_candidate(candidate, ends[i + 1]),
                ),
            )

        spans = let(_extract_candidates(self.kind, text), build_spans)
        return F.filter(
            spans, lambda span: span["is_base"] | (span["score"] >= threshold)
        )


@dataclass(frozen=True)
class PersonalDataDetector:
    """Detects rule-based (base) PII spans, plus any candidates scoring at least ``threshold``.

    Null or empty text has no spans, and long text is never truncated. Rows are processed
    independently, so null ids and duplicate rows are allowed. Other columns pass through unless an
    output column overwrites them. Empty input produces empty output.
    """

    classifiers: Sequence[SpanClassifier]
    threshold: float

    def spans(self, text: Column) -> Column:
        """Return the detected spans with ``kind``, ``start``, ``end``, ``is_base`` and ``score``.

        Offsets are in code points. Spans are ordered by entity type and then by position, and
        spans of different types may overlap.
        """
        classifiers_by_type = {
            classifier.kind.name: classifier for classifier in self.classifiers
        }
        entity_types = [classifier.kind for classifier in self.classifiers]
        return _collect_for_hinted_kinds(
            entity_types,
            text,
            lambda entity_type: classifiers_by_type[entity_type.name].spans(
                text, self.threshold
            ),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``pii_spans`` column with the spans detected in ``text``."""
        return with_struct_fields(
            docs, make_struct(pii_spans=self.spans(F.col("text")))
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with its entity type, e.g. ``[EMAIL]``. Preserves nulls."""
        text = F.col("text")
        return with_struct_fields(
            docs, make_struct(text=mask_spans(text, self.spans(text)))
        )


def fit_personal_data_detector(
    docs: DataFrame,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    threshold: float = 0.7,
) -> PersonalDataDetector:
    """Fit a detector on the candidates in ``text``. With none, labellers are weighted equally."""

    def extract_feature_vectors(entity_type: EntityType) -> Column:
        return F.transform(
            _extract_candidates(entity_type, F.col("text")),
            lambda candidate: make_struct(
                kind=F.lit(entity_type.name),
                features=_extract_features(entity_type, candidate),
            ),
        )

    features_df = docs.select(
        F.inline(
            _collect_for_hinted_kinds(
                entity_types, F.col("text"), extract_feature_vectors
            )
        )
    )
    feature_counts = sorted(features_df.groupBy("kind", "features").count().collect())
    classifiers = []
    for entity_type in entity_types:
        rows = [
            [*features, count]
            for name, features, count in feature_counts
            if name == entity_type.name
        ]
        matrix = np.array(rows, float).reshape(
            -1, len(entity_type.labellers) + len(_FEATURE_PATTERNS) + 1
        )
        classifiers.append(
            _train_span_classifier(entity_type, matrix[:, :-1], matrix[:, -1])
        )
    return PersonalDataDetector(classifiers, threshold)


def _train_span_classifier(
    entity_type: EntityType, features: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit a logistic regression, L2-regularized towards the label model's weights.

    The label model therefore acts as the fallback for unseen feature vectors.
    """
    votes = features[:, : len(entity_type.labellers)]
    initial_model = LabelModel(
        np.full(2, 0.5), np.full((2, len(entity_type.labellers)), _INITIAL_ACCURACY)
    )
    label_model = initial_model.fitted(votes, counts, symmetric=True)
    accuracies = label_model.accuracies[0]
    # A candidate with no positive vote provides no evidence of PII, so label it negative.
    labels = label_model.posterior(votes) * (votes > 0).any(axis=1)

    prior_weights = np.append(
        np.log(accuracies / (1 - accuracies)), np.zeros(len(_FEATURE_PATTERNS))
    )
    # Use an upper bound on the Hessian of the loss so that Newton steps never overshoot.
    hessian_bound = (features.T * counts) @ features / 4 + np.eye(len(prior_weights))
    weights = prior_weights.copy()
    for _ in range(_NEWTON_STEPS):
        residuals = counts * (sigmoid(features @ weights) - labels)
        weights -= np.linalg.solve(
            hessian_bound, features.T @ residuals + weights - prior_weights
        )
    reliabilities = dict(zip(entity_type.labellers, accuracies.tolist(), strict=True))
    return SpanClassifier(entity_type, reliabilities, weights.tolist())


def _collect_for_hinted_kinds(
    entity_types: Sequence[EntityType],
    text: Column,
    extract_items: Callable[[EntityType], Column],
) -> Column:
    """Concatenate the items of all entity types whose hint matches, evaluating each hint once."""
    hints = sorted({entity_type.hint for entity_type in entity_types})

    def collect_items(hint_matches: Column) -> Column:
        arrays = [
            F.when(
                hint_matches[hints.index(entity_type.hint)], extract_items(entity_type)
            )
            for entity_type in entity_types
        ]
        return F.flatten(F.array_compact(F.array(*arrays)))

    return let(F.array(*(text.rlike(hint) for hint in hints)), collect_items)


def _extract_candidates(entity_type: EntityType, text: Column) -> Column:
    """Return the regex matches with their surrounding context, or null if there are none.

    ``advance`` is the distance from the end of the previous match to the end of the current one.
    """

    def attach_context(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: make_struct(
                value=value,
                before=F.right(gaps[i], F.lit(_CONTEXT_CHARS)),
                after=F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)),
                advance=F.length(gaps[i]) + F.length(value),
            ),
        )

    def build_candidates(values: Column) -> Column:
        candidates = let(
            F.split(text, entity_type.pattern),
            lambda gaps: attach_context(values, gaps),
        )
        return F.when(F.size(values) > 0, candidates)

    return let(
        F.regexp_extract_all(text, F.lit(entity_type.pattern), 0), build_candidates
    )


def _extract_features(entity_type: EntityType, candidate: Column) -> Column:
    votes = (labeller(candidate) for labeller in entity_type.labellers.values())
    regex_features = (
        candidate[field].rlike(pattern).cast("int")
        for field, pattern in _FEATURE_PATTERNS
    )
    return F.array(*votes, *regex_features)
