"""Parse formatted windows to verify that no content was lost, added or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.values import make_struct
from plumbline.llm.chat.template import ChatTemplate


def compute_conversation_digests(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from its window texts and loss masks.

    ``turns_sha256`` covers the role and text of every new turn, each followed by a newline.
    ``loss_sha256`` covers the unescaped text under the loss mask. Partial digests cannot be merged,
    so, unlike formatting, this collects a conversation's text into one row. Conversations within
    a single chunk (``stretch``) are hashed locally; only multi-chunk texts are shuffled.
    """

    def extract_loss_text(span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = (span["end"] - span["start"]).cast("int")
        return template.unescape(F.substring("text", start, length))

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    new_turns = F.filter(
        template.parse(F.col("text")), lambda _, i: i >= F.col("n_repeated")
    )
    window_part = F.struct(
        "first_turn",
        F.array_join(F.transform("turns", serialize_turn), "").alias("turns"),
        F.array_join(F.transform("loss_spans", extract_loss_text), "").alias("loss"),
    )
    chunks = (
        windows.withColumn("turns", new_turns)
        .groupBy("stretch")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
            F.sort_array(F.collect_list(window_part)).alias("parts"),
            (F.sum("n_new") == F.max("conversation_turns")).alias("is_whole"),
        )
    )
    unhashed_parts = F.when(~F.col("is_whole"), F.col("parts"))
    conversations = chunks.groupBy("stretch.conv_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "formatted_chars", "n_windows")
        ),
        F.first(F.when(F.col("is_whole"), _build_digest_struct(F.col("parts")))).alias(
            "digests"
        ),
        F.sort_array(F.flatten(F.collect_list(unhashed_parts))).alias("parts"),
    )
    with_digests = conversations.withColumn(
        "digests", F.coalesce("digests", _build_digest_struct(F.col("parts")))
    )
    return with_digests.select(
        "conv_id", "n_turns", "digests.*", "formatted_chars", "n_windows"
    )


def _build_digest_struct(parts: Column) -> Column:
    turns_text = F.array_join(parts["turns"], "")
    loss_text = F.array_join(parts["loss"], "")
    return make_struct(
        turns_sha256=F.sha2(turns_text, 256),
        loss_chars=F.length(loss_text).cast("bigint"),
        loss_sha256=F.sha2(loss_text, 256),
    )
