import random

import numpy as np
import pytest

from plumbline.llm.licenses.alignment import align
from plumbline.llm.licenses.index import winnow
from plumbline.llm.licenses.scan import scan_licenses
from plumbline.llm.licenses.templates import TEMPLATES, Template
from tests.llm.corpus import (
    collect_by_id,
    documents_df,
    replace_random_words,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)

MIT = TEMPLATES[0].text
BSD = TEMPLATES[3].text
APACHE = TEMPLATES[4].text


def smith_waterman(template: list[int], text: list[int]) -> int:
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal = scores[i, j] + (2 if template[i] == text[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def test_full_band_alignment_matches_smith_waterman():
    rng = random.Random(0)
    for _ in range(100):
        template, text = (rng.choices(range(3), k=rng.randint(1, 15)) for _ in range(2))
        score, pairs = align(template, text, -len(template), len(text))
        assert score == smith_waterman(template, text)
        assert all(template[i] == text[j] for i, j in pairs)


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).permutation(500), 4)
    assert np.diff([-1, *positions, 500]).max() <= 4 and len(positions) < 250


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = {
        i: f"{generate_text(i, 30)}\n{t.text}\n{generate_text(-i, 9)}"
        for i, t in enumerate(TEMPLATES)
    }
    for i, row in collect_by_id(scan_licenses(documents_df(spark, texts))).items():
        (match,) = row.matches
        assert (match.license, match.coverage) == (TEMPLATES[i].license, 1.0)
        assert texts[i][match.start : match.end] == TEMPLATES[i].text.rstrip("./")


def test_reports_coverage_and_spans_for_modified_licenses(spark):
    texts = {
        1: "é " + "".join(f" * {line}\n" for line in MIT.upper().splitlines()),
        2: replace_random_words(MIT, seed=1, changes=12),
        3: MIT.replace("subject to", f"{generate_text(1, 15)} subject to"),
        4: MIT[: len(MIT) // 2],
        5: "Released under the Foo License.",
        6: "All rights reserved. " * 3 + "Licensed under the Apache License 2.0",
    }
    rows = collect_by_id(scan_licenses(documents_df(spark, texts)))
    assert [(m.license, m.coverage, len(m.spans)) for m in rows[1].matches] == [
        ("MIT", 1.0, 1)
    ]
    assert rows[2].licenses == ["MIT"] and 0.88 < rows[2].matches[0].coverage < 0.95
    first, second = (
        texts[3][span.start : span.end] for span in rows[3].matches[0].spans
    )
    assert first.endswith("to do so") and second.startswith("subject to")
    assert rows[5].matches == []
    assert [m.license for m in rows[6].matches] == ["All-Rights-Reserved"] * 3 + [
        "Apache-2.0"
    ]
    partial_match = collect_by_id(
        scan_licenses(documents_df(spark, texts), min_coverage=0.4)
    )[4].matches[0]
    assert partial_match.coverage == pytest.approx(0.5, abs=0.06)
    assert rows[4].matches == [partial_match] and rows[4].licenses == ["MIT"]


def test_reports_license_excerpt_with_partial_coverage(spark):
    grant = MIT[: MIT.index(". THE")]
    header = APACHE[: APACHE.index(" Unless")]
    texts = {
        1: f"{generate_text(1, 30)} {grant}. {generate_text(2, 30)}",
        2: header,
        3: "under the MIT",
    }
    rows = collect_by_id(scan_licenses(documents_df(spark, texts)))
    actual = {
        i: [(m.license, m.coverage, texts[i][m.start : m.end]) for m in row.matches]
        for i, row in rows.items()
    }
    assert actual == {
        1: [("MIT", 87 / 163, grant)],
        2: [("Apache-2.0", 39 / 86, header)],
        3: [],
    }


def test_detects_excerpt_regardless_of_template_length(spark):
    # A synthetic 3,000-word license.
    template = Template("Own", generate_text(1, 3000))
    texts = {
        size: " ".join(template.text.split()[1000 : 1000 + size]) for size in (29, 30)
    }
    rows = collect_by_id(scan_licenses(documents_df(spark, texts), [template]))
    assert [m.coverage for m in rows[30].matches] == [0.01] and rows[29].matches == []


def test_reports_both_excerpt_and_following_license(spark):
    clauses = BSD[: BSD.index(". THIS")]
    texts = {i: f"{clauses}.\n{template.text}" for i, template in enumerate(TEMPLATES)}
    for i, row in collect_by_id(scan_licenses(documents_df(spark, texts))).items():
        actual = [(m.license, m.coverage) for m in row.matches]
        assert actual == [("BSD-3-Clause", 98 / 214), (TEMPLATES[i].license, 1.0)]


def test_handles_edge_case_rows(spark):
    long_text = f"{'word ' * 400_000}Released under the MIT License."
    rows = [(1, None), (2, ""), (None, long_text), (3, MIT), (3, MIT)]
    rows += [(4, "All rights"), (5, "reserved")]
    docs_df = with_conflicting_columns(documents_df(spark, rows))
    results = scan_licenses(docs_df).select("doc_id", "licenses", "result").collect()
    assert sorted(str(row.doc_id) for row in results if row.licenses == ["MIT"]) == [
        "3",
        "3",
        "None",
    ]
    assert sum(row.licenses == [] for row in results) == 4
    assert {row.result for row in results} == {"own"}
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_supports_custom_templates_without_shuffle(spark):
    docs_df = spark.range(1).selectExpr("'This is Copyleft!' AS text")
    result_df = scan_licenses(docs_df, [Template("Own", "copyleft")])
    assert result_df.first().licenses == ["Own"] and "Exchange" not in physical_plan(
        result_df
    )
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [Template("Own", "...")])
