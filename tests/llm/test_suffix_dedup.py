import os
import random

import numpy as np
import pytest

from plumbline.llm.common.texts import Texts
from plumbline.llm.suffix_dedup.repeats import remove_repeated_bytes
from plumbline.llm.suffix_dedup.sorting import common_prefix_length, multikey_quicksort
from tests.comparing import assert_rows
from tests.llm.brute_force import brute_force_duplicate_masks
from tests.llm.corpus import (
    collect_by_id,
    documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def assert_matches_brute_force(
    spark, texts: dict[int, str], length: int, bucket_rows: int
) -> None:
    rows = collect_by_id(
        remove_repeated_bytes(documents_df(spark, texts), length, bucket_rows)
    )
    masks = brute_force_duplicate_masks(texts, length)
    assert 0 < np.concatenate(list(masks.values())).mean() < 1
    for doc_id, mask in masks.items():
        expected_spans = np.flatnonzero(
            np.diff(mask, prepend=False, append=False)
        ).reshape(-1, 2)
        assert [
            list(span) for span in rows[doc_id].removed_spans
        ] == expected_spans.tolist()
        raw_bytes = np.frombuffer(texts[doc_id].encode(), np.uint8)
        assert (rows[doc_id].kept_bytes, rows[doc_id].n_removed) == (
            bytes(raw_bytes[~mask]),
            mask.sum(),
        )


def test_multikey_quicksort_matches_brute_force_ranks():
    rng = random.Random(0)
    prefixes = [b"", b"\0" * 7, b"stem " * 4]
    items = [
        rng.choice(prefixes) + bytes(rng.choices(b"\0a\xff", k=i % 9))
        for i in range(600)
    ]
    sort_keys = [(i % 2, item) for i, item in enumerate(items)]
    texts = Texts(items)
    ranks = multikey_quicksort(texts, texts.starts, texts.ends, np.arange(600) % 2)
    assert ranks.tolist() == [
        sum(other < key for other in sort_keys) for key in sort_keys
    ]

    lengths = texts.ends - texts.starts
    prefix_lengths = common_prefix_length(
        texts, texts.starts, texts.starts[::-1], np.minimum(lengths, lengths[::-1])
    )
    pairs = zip(items, items[::-1], strict=True)
    assert prefix_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairs
    ]


@pytest.mark.parametrize(("length", "bucket_rows"), [(16, 5), (17, 1), (20, 2500)])
def test_finds_duplicates_across_boundaries_with_binary_alphabet(
    spark, length, bucket_rows
):
    rng = random.Random(length)
    texts = {i: "".join(rng.choices("ab", k=rng.randint(0, 120))) for i in range(40)}
    assert_matches_brute_force(spark, texts, length, bucket_rows)


def test_deduplicates_copies_shared_passages_and_periodic_text(spark, as_if_large):
    base = generate_text(0, 300)
    passage = generate_text(1, 45)
    line = generate_text(2, 22)
    texts = [
        base,
        base,
        *(replace_random_words(base, seed, 6) for seed in range(5)),
        "é" * 500,
        "ab " * 67 + "x",
    ]
    texts += [
        f"{generate_text(10 + i, 40)} {passage} {generate_text(100 + i, 40)}"
        for i in range(40)
    ]
    texts += [
        f"{generate_text(200 + i, 40)} {line} {generate_text(300 + i, 40)}"
        for i in range(40)
    ]
    texts += [
        f"{delimiter}{'q' * size}{delimiter}"
        for delimiter, size in enumerate((199, 200, 200))
    ]
    assert_matches_brute_force(spark, dict(enumerate(texts)), length=200, bucket_rows=6)


def test_handles_edge_case_rows(spark):
    short_text = generate_text(1, 50)
    long_text = generate_text(2, 100_000)
    excerpt = long_text.encode()[131_000:131_400].decode(errors="ignore")
    rows = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (None, long_text),
        (4, excerpt),
        (5, "a" * 10**6),
    ]
    docs_df = with_conflicting_columns(documents_df(spark, rows))
    assert_rows(
        remove_repeated_bytes(docs_df).select("doc_id", "text", "ranges"),
        [(1, None, "own"), (None, long_text.replace(excerpt, ""), "own")]
        + [(doc_id, "", "own") for doc_id in (2, 3, 3, 4, 5)],
    )
    assert remove_repeated_bytes(docs_df.limit(0)).count() == 0
