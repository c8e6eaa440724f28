"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.frames import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü ça ñe".split()
_FUNCTION_WORDS = "the of and to in is that".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    doc variant fact result row node copy ranges start end size digest set_id stream draw tokens
    offset bucket block length shard slot keep n_hit n_removed matches spans pii_spans position
    system range rank score
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, sentences = random.Random(seed), []
    while num_words:
        length = min(rng.randint(4, 12), num_words)
        sentence = (
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(length)
        )
        sentences.append(" ".join(sentence).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def replace_random_words(text: str, seed: int, changes: int) -> str:
    """Replace ``changes`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), changes):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def documents_df(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("own")
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
