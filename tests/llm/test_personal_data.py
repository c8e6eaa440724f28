"""All names, numbers, addresses and credentials in these tests are synthetic."""

import random
import re

import pytest

from plumbline.llm.pii.detector import fit_personal_data_detector
from tests.comparing import assert_rows
from tests.llm.brute_force import BASE_PII_RULES, find_base_pii_spans
from tests.llm.corpus import (
    collect_by_id,
    documents_df,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)

MASKING_CASES = {
    "Write to jo.81@mail.example.com or 10.0.0.255.": "Write to [EMAIL] or [IP].",
    "𝄞é 4111 1111 1111 1111, +1 (555) 010-9999": "𝄞é [CARD], [PHONE]",
    "My card is 3782 822463 10005.": "My card is [CARD].",
    "Call (555) 010-9999 now": "Call [LOCAL_PHONE] now",
    "ssn 123-45-6789": "ssn [NATIONAL_ID]",
    "Pay into DE89 3704 0044 0532 0130 00.": "Pay into [IBAN].",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[ACCESS_KEY]"',
    "Use password=hunter22 there": "Use password=[PASSWORD] there",
    "Dear Mary Smith, you live at 12 Maple Street.": "Dear [NAME], you live at [ADDRESS].",
}
NON_PII_TEXTS = [
    "It has 999.1.1.1 and 12 of 2024, at 10:30:15 or so.",
    "See order 555-010-9999 and invoice 1234567812345678.",
    "In commit 0123456789abcdef0123456789abcdef we left New York.",
    "Note: nothing at https://example.com/page. Password: required",
]


@pytest.fixture(scope="module")
def detector(spark):
    texts = [*MASKING_CASES, *NON_PII_TEXTS, *(generate_text(i, 80) for i in range(20))]
    return fit_personal_data_detector(documents_df(spark, dict(enumerate(texts))))


def test_base_spans_match_brute_force(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"..@@+- ()_aé𝄞\n",
        "1",
        "25",
        "256",
        "007",
        "b.c",
        "4111111111111111",
        "1.2.3",
    ]
    texts = {i: "".join(rng.choices(fragments, k=60)) for i in range(400)}
    texts[400] = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 +12345678+1234567 " * 300
    detected_types = set()
    for doc_id, row in collect_by_id(detector.find(documents_df(spark, texts))).items():
        base_spans = [span[:3] for span in row.pii_spans if span.is_base]
        assert base_spans == find_base_pii_spans(texts[doc_id])
        detected_types.update(pii_type for pii_type, *_ in base_spans)
    assert detected_types == set(BASE_PII_RULES)


def test_redacts_pii_and_preserves_non_pii_text(spark, detector):
    expected = MASKING_CASES | {
        text: text for text in [*NON_PII_TEXTS, generate_text(99, 2000)]
    }
    redacted_df = detector.redact(documents_df(spark, dict(enumerate(expected))))
    assert_rows(redacted_df, enumerate(expected.values()))


def test_labeller_disagreeing_with_majority_gets_low_reliability(spark):
    # The card numbers have a valid format, issuer and context, but most fail the checksum.
    docs_df = documents_df(
        spark, {i: f"credit card 4000 0000 0000 {1000 + i}" for i in range(200)}
    )
    detector = fit_personal_data_detector(docs_df)
    (card_classifier,) = (
        clf for clf in detector.classifiers if clf.kind.name == "card"
    )
    assert (
        card_classifier.reliabilities["checksum"]
        < 0.6
        < 0.9
        < card_classifier.reliabilities["issuer"]
    )
    assert_rows(
        detector.redact(docs_df).select("text").distinct(), [("credit card [CARD]",)]
    )


def test_handles_edge_case_rows(spark, detector):
    repetitive_text = " ".join(
        fragment * 200_000 for fragment in ("a", "7", "1 ", "b.", "+", "A", "=", "x@")
    )
    many_emails = "é x@y.zz" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.cc"),
        (3, "a@b.cc"),
        (None, many_emails),
        (4, repetitive_text),
    ]
    docs_df = with_conflicting_columns(documents_df(spark, rows))
    assert_rows(
        fit_personal_data_detector(docs_df)
        .redact(docs_df)
        .select("doc_id", "text", "spans"),
        [
            (1, None, "own"),
            (2, "", "own"),
            (None, "é [EMAIL]" * 30_000, "own"),
            (4, repetitive_text, "own"),
        ]
        + [(3, "[EMAIL]", "own")] * 2,
    )
    assert (
        fit_personal_data_detector(docs_df.limit(0)).find(docs_df.limit(0)).count() == 0
    )


def test_redaction_plan_has_no_shuffle_or_python_udf(spark, detector):
    plan = physical_plan(
        detector.redact(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
