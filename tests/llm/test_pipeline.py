import pytest

import corpus_pipeline
from plumbline.frames import create_local_df
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

BENCHMARK_ITEM = generate_text(500, 20)
CLEAN_DOCS = {i: generate_text(i, 150) for i in range(60)}
LOW_QUALITY_DOCS = {
    100 + i: " ".join(f"{word}$$$" for word in generate_text(100 + i, 80).split())
    for i in range(8)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: replace_random_words(CLEAN_DOCS[2], 0, 1)}
CONTAMINATED_DOCS = {300: f"{generate_text(300, 80)} {BENCHMARK_ITEM}"}
# The email address is synthetic.
PII_DOCS = {400: f"{generate_text(400, 80)} Ask jo@example.com today."}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    )
    rows = [(i, text, "en", f"source {i % 3}", len(text)) for i, text in texts.items()]
    rows += [
        rows[0],
        (500, None, None, None, None),
        (None, generate_text(501, 30_000), None, None, None),
    ]
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_docs_and_preserves_schema(spark, folder, tmp_path):
    docs_df = input_df = with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [{*LOW_QUALITY_DOCS, 500}, DUPLICATE_DOCS, CONTAMINATED_DOCS, ()],
    ):
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_ids.difference_update(dropped_ids)
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )

    rows = docs_df.collect()
    assert len(rows) == len(remaining_ids) and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert {value for row in rows for value in row[5:]} == {"own"}
    texts = {row.doc_id: row.text for row in rows}
    assert CLEAN_DOCS.items() <= texts.items() and texts[400].endswith(
        "Ask [EMAIL] today."
    )


def test_full_pipeline_mixes_only_retained_docs(spark, folder):
    blocks = corpus_pipeline.run(spark, folder).collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} == {
        *CLEAN_DOCS,
        *PII_DOCS,
        None,
    }
    assert sum(block.n_words for block in blocks) == pytest.approx(1.5 * 39_083, abs=2)
    assert not any("@" in block.text or "$" in block.text for block in blocks)


def test_stages_return_no_rows_for_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 0")
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
