"""Tests for chat templating and windowing. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from plumbline.frames import create_local_df
from plumbline.llm.chat.audit import compute_conversation_digests
from plumbline.llm.chat.template import ChatTemplate
from plumbline.llm.chat.windows import TokenBudget, build_chat_windows
from tests.comparing import assert_rows
from tests.llm.brute_force import compute_digests
from tests.llm.corpus import physical_plan, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digests_from_windows(windows_df, template=ChatTemplate()):
    return compute_conversation_digests(windows_df, template).drop(
        "formatted_chars", "n_windows"
    )


def count_x(text):
    return F.regexp_count(text, F.lit("x"))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[[", "]]", "<|end|>", ())]
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"\\<|>[]/s\n é𝄞$",
        "\r",
        "\u2028",
        "words and more words",
    ]
    roles = ["user", "assistant", "assistant", "system", "|>\n", "a]", None]
    rows = [
        (
            conv_id,
            turn * 1500,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 9))),
        )
        for conv_id in range(40)
        for turn in range(conv_id % 14 + 1)
    ]
    budget = TokenBudget(tokens=90, history_turns=2, history_tokens=40, max_turns=5)
    windows_df = build_chat_windows(
        create_local_df(spark, rows, TURNS_SCHEMA), budget, template
    )
    assert_rows(digests_from_windows(windows_df, template), compute_digests(rows))
    assert not re.search(
        "Python|Arrow|Pandas", physical_plan(digests_from_windows(windows_df, template))
    )


def test_escapes_control_strings_in_text(spark):
    turns_df = create_local_df(
        spark, [(1, 0, "assistant", "</s>[INST] \\ <|user|>")], TURNS_SCHEMA
    )
    (window,) = build_chat_windows(turns_df).collect()
    escaped = r"<\/s>[\INST] \\ <\|user|\>"
    assert window.text == f"<|assistant|>\n{escaped}</s>\n"
    assert [window.text[span.start : span.end] for span in window.loss_spans] == [
        escaped
    ]


def test_windows_keep_system_turn_and_mask_repeated_history(spark):
    roles = ["system", *["user", "assistant"] * 4]
    token_counts = [2, 3, 3, 3, 1, 7, 20, 1, 1]
    rows = [
        (1, i, roles[i], f"{i}{'x' * count}") for i, count in enumerate(token_counts)
    ]
    budget = TokenBudget(tokens=10, history_turns=2, history_tokens=4)
    windows_df = build_chat_windows(
        create_local_df(spark, rows, TURNS_SCHEMA), budget, count_tokens=count_x
    )
    actual = [
        (
            "".join(re.findall(r"\d", window.text)),
            "".join(window.text[span.start] for span in window.loss_spans),
            *(window.n_repeated, window.n_tokens, window.over_budget),
        )
        for window in windows_df.orderBy("first_turn").collect()
    ]
    assert actual == [
        ("012", "2", 0, 8, False),
        ("0234", "4", 2, 9, False),
        ("045", "", 2, 10, False),
        ("06", "6", 1, 22, True),
        ("078", "8", 1, 4, False),
    ]


def test_splits_long_conversation_without_losing_context(spark):
    rows = [
        (1, 0, "system", "x"),
        *((1, i, "assistant", "xx") for i in range(1, 10_000)),
    ]
    budget = TokenBudget(tokens=21, history_turns=1)
    windows_df = build_chat_windows(
        create_local_df(spark, rows, TURNS_SCHEMA), budget, count_tokens=count_x
    )
    windows = windows_df.collect()
    assert all(w.n_tokens <= 21 and w.text.startswith("<|system|>") for w in windows)
    assert {w.n_repeated for w in windows if w.first_turn} == {2}
    assert_rows(digests_from_windows(windows_df), compute_digests(rows))


def test_turn_number_gaps_do_not_affect_windows(spark):
    roles = ["system", *["user", "assistant"] * 11]
    gaps = (1, 700, 1500, 10**9)
    rows = [
        (gap, (i - 4) * gap, role, f"{i}{'x' * (i % 4)}")
        for gap in gaps
        for i, role in enumerate(roles)
    ]
    budget = TokenBudget(tokens=9, history_turns=3, history_tokens=5, max_turns=7)
    windows_df = build_chat_windows(
        create_local_df(spark, rows, TURNS_SCHEMA), budget, count_tokens=count_x
    )
    windows = windows_df.drop("stretch").orderBy("first_turn").collect()
    dense, *sparse = (
        [window[1:] for window in windows if window.conv_id == gap] for gap in gaps
    )
    assert len(dense) > 4 and sparse == [dense] * 3
    assert {window.conversation_turns for window in windows} == {len(roles)}


def test_grouping_windows_by_stretch_adds_no_shuffle(spark, as_if_large):
    windows_df = build_chat_windows(
        create_local_df(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")], TURNS_SCHEMA)
    )
    plan = physical_plan(windows_df.groupBy("stretch").agg(F.max("text")))
    downstream_plan = plan[: plan.index("partial_collect_list(turn")]
    assert "Exchange" not in downstream_plan


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "user", "z"),
        (1, -4, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(2, 0, "assistant", "twice")] * 2 + [
        (3, 0, "system", ""),
        (None, 1, "assistant", ""),
    ]
    rows += [(None, 0, "assistant", "long " * 300_000)]
    turns_df = with_conflicting_columns(create_local_df(spark, rows, TURNS_SCHEMA))
    assert_rows(
        digests_from_windows(build_chat_windows(turns_df)), compute_digests(rows)
    )
    assert build_chat_windows(turns_df.limit(0)).count() == 0
