import random
import re

import pytest

from plumbline.llm.sentence_dedup import remove_repeated_sentences
from tests.comparing import assert_rows
from tests.llm.corpus import (
    collect_by_id,
    documents_df,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = "One is here. Two follows it! Is three the last?"


def split_into_sentences(text: str) -> list[str]:
    parts = re.split(r"""\s*\n\s*|(?<=[.!?])\s+|(?<=[.!?]["')\]])\s+""", text.strip())
    return [part for part in parts if part]


def brute_force_sentence_dedup(
    texts: dict[int, str], width: int
) -> dict[int, list[str]]:
    seen, deduped_by_id = set(), {}
    for doc_id in sorted(texts):
        sentences, removed_indices = split_into_sentences(texts[doc_id]), set()
        for start in range(len(sentences) - width + 1):
            span = tuple(sentences[start : start + width])
            if span in seen:
                removed_indices.update(range(start, start + width))
            seen.add(span)
        deduped_by_id[doc_id] = [
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        ]
    return deduped_by_id


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force(spark, configure, width):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(width)
    sentence_pool = [
        "Ça va.",
        "Yes!",
        'He said "no."',
        "Why  not?",
        "a title\n",
        "Pi is 3.14.",
        "Z.",
    ]
    texts = {
        i: " ".join(rng.choices(sentence_pool, k=rng.randint(0, 12))) for i in range(80)
    }
    rows = collect_by_id(remove_repeated_sentences(documents_df(spark, texts), width))
    for doc_id, expected in brute_force_sentence_dedup(texts, width).items():
        row, original = rows[doc_id], texts[doc_id]
        removed = [
            s
            for span in row.removed_spans
            for s in split_into_sentences(original[span.start : span.end])
        ]
        assert split_into_sentences(row.text) == expected
        assert row.n_removed == len(removed) == row.n_sentences - len(expected)


def test_keeps_first_occurrence_and_preserves_line_breaks(spark):
    texts = {
        1: f" {PASSAGE} ",
        2: f"Start. {PASSAGE}\nEnd.",
        3: f"Top\n{PASSAGE} Rest.",
    }
    texts[4] = PASSAGE
    deduped_df = remove_repeated_sentences(documents_df(spark, texts)).select(
        "doc_id", "text"
    )
    assert_rows(
        deduped_df, [(1, texts[1]), (2, "Start.\nEnd."), (3, "Top\nRest."), (4, "")]
    )


def test_word_thresholds_keep_short_spans_and_remove_long_sentences(spark):
    long_sentence = "word " * 59 + "end."
    texts = {
        1: f"A. B. C.\nOwn.\n{long_sentence}",
        2: f"A. B. C.\nOther.\n{long_sentence}",
    }
    deduped_df = remove_repeated_sentences(
        documents_df(spark, texts), min_words=10, long_words=50
    )
    assert collect_by_id(deduped_df)[2].text == "A. B. C.\nOther."


def test_deduplicates_long_passage_starting_or_ending_mid_sentence(spark):
    sent_a, sent_b, sent_c = (
        " ".join(f"{letter}{n}" for n in range(18)) for letter in "abc"
    )
    texts = {
        1: f"First comes {sent_a}. {sent_b}. {sent_c}. End of one.",
        2: f"Then {sent_a}. {sent_b}. {sent_c}. End of two.",
        3: f"{sent_c}. {sent_a}. {sent_b} and so on.",
        4: f"{sent_c}. {sent_a}. {sent_b} and much more.",
        5: f"Too little is shared. {sent_b}. {sent_c}.",
    }
    deduped_df = remove_repeated_sentences(documents_df(spark, texts), long_words=50)
    expected = texts | {2: f"Then {sent_a}. End of two.", 4: f"{sent_b} and much more."}
    assert_rows(deduped_df.select("doc_id", "text"), list(expected.items()))


def test_long_passage_dedup_matches_brute_force(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(5)
    word_pool = ["ça", "va", "ça", "va", "ça.", "va!"]
    texts = {
        i: " ".join(rng.choices(word_pool, k=rng.randint(0, 25))) for i in range(200)
    }
    rows = collect_by_id(
        remove_repeated_sentences(documents_df(spark, texts), long_words=6)
    )
    seen = set()
    for doc_id, text in texts.items():
        sentences, removed_indices = split_into_sentences(text), set()
        words = [[], *(sentence.split() for sentence in sentences), []]
        for length in (1, 2, 3):
            for start in range(len(sentences) - length + 1):
                span = tuple(sentences[start : start + length])
                context_size = (
                    0 if length == 3 else max(6 - len(" ".join(span).split()), 0)
                )
                contexts = (
                    words[start][::-1][:context_size],
                    words[start + length + 1][:context_size],
                )
                span_keys = {
                    (span, i, *context)
                    for i, context in enumerate(contexts)
                    if len(context) == context_size
                }
                if span_keys & seen:
                    removed_indices.update(range(start, start + length))
                seen |= span_keys
        assert split_into_sentences(rows[doc_id].text) == [
            s for i, s in enumerate(sentences) if i not in removed_indices
        ]


def test_handles_edge_case_rows(spark, any_size):
    long_text = generate_text(1, 200_000)
    rows = [(1, None), (2, ""), (3, PASSAGE), (3, PASSAGE), (None, PASSAGE)]
    rows += [(4, f"{long_text} {PASSAGE}")]
    docs_df = with_conflicting_columns(documents_df(spark, rows))
    assert_rows(
        remove_repeated_sentences(docs_df).select(
            "doc_id", "text", "n_removed", "fact"
        ),
        [
            (1, None, 0, "own"),
            (2, "", 0, "own"),
            (None, "", 3, "own"),
            (4, long_text, 3, "own"),
        ]
        + [(3, PASSAGE, 0, "own")] * 2,
    )
    assert remove_repeated_sentences(docs_df.limit(0)).count() == 0
