"""Check the corpus queries on the test tables against SQL or brute-force references."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumbline.llm import queries, queries_sql
from plumbline.sources.warehouse import read_parquet_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.brute_force import (
    find_base_pii_spans,
    compute_digests,
    brute_force_duplicate_masks,
    brute_force_mixture_targets,
)
from tests.llm.corpus import collect_by_id, documents_df


@pytest.fixture(scope="module")
def folder(data_folder) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(table(folder, "documents", "doc_id", "text"))


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def digest(entries) -> str:
    return sha256(",".join(entries).encode()).hexdigest()


def test_license_matches(spark, folder, texts):
    rows = collect_by_id(queries.license_matches(spark, folder))
    license_markers = {
        "MIT": "MIT License",
        "GPL-3.0": "version 3",
        "Apache-2.0": "Apache",
    }
    for name, marker in license_markers.items():
        expected_ids = {doc_id for doc_id, text in texts.items() if marker in text}
        assert {
            doc_id for doc_id, row in rows.items() if name in row.licenses
        } == expected_ids
    assert rows.keys() == texts.keys() and any(row.licenses for row in rows.values())


def test_deduplicated_sentences(spark, folder, texts):
    rows = collect_by_id(queries.deduplicated_sentences(spark, folder))
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicate_ids = [
        i
        for i, text in texts.items()
        if first_id_by_text[text] != i and len(text.split()) >= 50
    ]
    assert duplicate_ids and all(rows[doc_id].text == "" for doc_id in duplicate_ids)
    assert sum(rows[doc_id].text == text for doc_id, text in texts.items()) > 0.6 * len(
        texts
    )


def test_keeps_only_first_occurrence_of_short_passage(spark, tmp_path):
    # Synthetic boilerplate: three sentences, ten words in total.
    passage = "Thanks for reading. Please share this page. Come back soon."
    texts = {i: f"Page {i} begins. {passage} Page {i} ends." for i in range(300)} | {
        300: passage
    }
    documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    deduped_df = queries.deduplicated_sentences(spark, str(tmp_path)).select(
        "doc_id", "text", "n_removed"
    )
    trimmed_rows = [(i, f"Page {i} begins. Page {i} ends.", 3) for i in range(1, 300)]
    assert_rows(deduped_df, [(0, texts[0], 0), *trimmed_rows, (300, "", 3)])


def test_formatted_conversations(spark, folder):
    digests_df = queries.formatted_conversation_digests(
        read_parquet_table(spark, folder, "conversations")
    )
    turns = table(folder, "conversations", "conv_id", "turn", "role", "text")
    assert_rows(digests_df.drop("formatted_chars", "n_windows"), compute_digests(turns))


@pytest.mark.parametrize(
    "name", ["near_duplicate_classes", "benchmark_overlap", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, shop_folder, name):
    result_df = getattr(queries, name)(spark, shop_folder)
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), shop_folder)


def test_deduplicated_bytes(spark, folder, texts):
    expected = []
    for doc_id, mask in brute_force_duplicate_masks(texts, 200).items():
        kept_bytes = np.frombuffer(texts[doc_id].encode(), np.uint8)[~mask]
        span_count = int(np.diff(mask, prepend=False, append=False).sum()) // 2
        expected.append(
            (
                doc_id,
                len(mask),
                int(mask.sum()),
                span_count,
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(queries.deduplicated_bytes(spark, folder), expected)


def test_personal_data_spans(spark, folder, texts):
    rows = collect_by_id(queries.personal_data_spans(spark, folder))
    for doc_id, text in texts.items():
        spans = find_base_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(pii_type for pii_type, *_ in spans)
        expected = *(
            counts[pii_type] for pii_type in ("email", "ip", "card", "phone")
        ), digest(serialized_spans)
        assert rows[doc_id][1:6] == expected and set(serialized_spans) <= set(
            rows[doc_id].spans.split(",")
        )


def test_quality_scores(spark, folder, texts):
    rows = collect_by_id(queries.quality_scores(spark, folder))
    labels = table(folder, "labels", "doc_id", "quality")
    assert rows.keys() == texts.keys()
    assert np.mean([rows[doc_id].keep == quality for doc_id, quality in labels]) > 0.95


def test_mix_usage(spark, folder, texts):
    rows = collect_by_id(queries.mix_usage(spark, folder))
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, source in table(folder, "documents", "doc_id", "source"):
        assert (
            rows[doc_id].taken
            <= 2 * rows[doc_id].size
            == 2 * len(texts[doc_id].split())
        )
        source_sizes[source] += rows[doc_id].size
        sampled_sizes[source] += rows[doc_id].taken
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    assert sampled_sizes == pytest.approx(
        brute_force_mixture_targets(source_sizes, weights, 1.5, 2), abs=0.51
    )
