import random

import pytest

from plumbline.frames import create_local_df
from plumbline.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows
from tests.llm.brute_force import brute_force_contamination
from tests.llm.corpus import (
    collect_by_id,
    documents_df,
    physical_plan,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("automaton_bytes", [2**22, 600])
def test_matches_brute_force_with_single_or_split_automaton(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_random_text(num_words: int) -> str:
        pairs = zip(
            rng.choices("aAbéÉ1", k=num_words),
            rng.choices([" ", ",\n", "_"], k=num_words),
        )
        return "".join(word + separator for word, separator in pairs)

    texts = {i: generate_random_text(rng.randint(0, 40)) for i in range(120)}
    items = [(i, generate_random_text(3 + i % 6)) for i in range(5, 25)]
    result_df = find_contamination(
        documents_df(spark, texts),
        create_local_df(spark, items, ITEMS_SCHEMA),
        ["text"],
        4,
        automaton_bytes,
    )
    expected = brute_force_contamination(texts, items, 4)
    assert_rows(result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected)
    assert 20 < sum(n_hit > 0 for _, _, n_hit, _ in expected) < 120


def test_question_and_answer_spans_map_to_original_text(spark):
    item = ("q1", "What is the Größe of it?", "Forty-two cubits")
    benchmark_df = create_local_df(
        spark, [item], "item_id string, question string, answer string"
    )
    text = "𝄞 Né: WHAT is,\n the Größe of it… no; what IS the Größe of it -- so: forty two cubits."
    docs_df = create_local_df(spark, [(1, text)], "doc_id bigint, text string")
    result_df = find_contamination(docs_df, benchmark_df, ["question", "answer"])
    spans = [
        text[span.start : span.end] for span in collect_by_id(result_df)[1].hit_spans
    ]
    assert spans == ["what IS the Größe of it", "forty two cubits"]
    assert "Exchange" not in physical_plan(result_df)


def test_handles_edge_case_rows(spark):
    item = generate_text(0, 12)
    items_df = create_local_df(
        spark, [(7, item), (7, item), (None, item), (8, None), (9, "?!")], ITEMS_SCHEMA
    )
    rows = [(1, None), (2, ""), (3, item), (3, item), (None, f"{'w ' * 500_000}{item}")]
    docs_df = with_conflicting_columns(documents_df(spark, rows))
    assert_rows(
        find_contamination(docs_df, items_df).select(
            "doc_id", "n_words", "n_hit", "item_ids"
        ),
        [(1, 0, 0, []), (2, 0, 0, []), (None, 500_012, 12, ["", "7"])]
        + [(3, 12, 12, ["", "7"])] * 2,
    )
    assert_rows(drop_contaminated(docs_df, items_df), docs_df.filter("doc_id < 3"))
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 5
    assert find_contamination(docs_df.limit(0), items_df).count() == 0
