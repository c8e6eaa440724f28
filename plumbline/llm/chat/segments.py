"""Group the turns of arbitrarily long conversations into bounded segments, one per row.

Texts are shuffled by the ``stretch`` key, which identifies a chunk: one conversation's turns within
a range of turn numbers. Each segment is assembled in the chunk containing its first new turn, so
only turns whose segment crosses a chunk boundary are shuffled again.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.values import make_struct
from plumbline.llm.common.documents import NULL_ID_SENTINEL

# Turn numbers that differ only in this many low bits share a chunk and are sorted by one task.
_CHUNK_BITS = 12

# Maps a turn's position, role and text to a struct whose first field is ``position``.
TurnFormatter = Callable[[Column, Column, Column], Column]


def segment_turns(
    turns: DataFrame, size: int, overlap: int, format_turn: TurnFormatter
) -> DataFrame:
    """Return one row per segment: up to ``overlap`` earlier turns, then up to ``size`` new ones.

    Each row has its ``turns``, the number of overlapping turns (``carried``), its chunk key
    (``stretch``), the ``conversation_turns`` count and the initial ``system`` turn, if any.
    """
    chunked_turns = _assign_chunks(turns)
    chunk_stats = _compute_chunk_stats(chunked_turns)
    positioned = _placed(chunked_turns, chunk_stats, size, overlap)
    positioned = positioned.withColumn(
        "turn", format_turn(F.col("position"), F.col("role"), F.col("text"))
    )

    starts_in_chunk = F.expr("start BETWEEN before AND before + size - 1")
    system_prompt = F.when(F.col("position") == F.col("start"), F.col("system"))
    segments = (
        positioned.filter(starts_in_chunk)
        .groupBy("stretch", "start", "conversation_turns")
        .agg(
            F.collect_list("turn").alias("own"),
            F.first(system_prompt, True).alias("opening"),
        )
    )
    boundary_turns = _collect_boundary_turns(
        positioned.filter(~starts_in_chunk), chunk_stats, size
    )
    matched_turns = F.filter("guests", lambda entry: entry["start"] == F.col("start"))[
        "turn"
    ]
    system_turn = format_turn(F.lit(0), F.lit("system"), F.col("opening"))
    overlap_turns = F.filter("turns", lambda turn: turn["position"] < F.col("start"))
    return (
        segments.join(boundary_turns, "stretch", "left")
        .withColumn(
            "turns", F.sort_array(F.concat("own", F.coalesce(matched_turns, F.array())))
        )
        .select(
            *("stretch", "conversation_turns", "turns"),
            F.when(F.isnotnull("opening"), system_turn).alias("system"),
            F.size(overlap_turns).alias("carried"),
        )
    )


def _assign_chunks(turns: DataFrame) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return turns.select(
        make_struct(
            conv_id=F.col("conv_id"), number=F.shiftright(turn, _CHUNK_BITS)
        ).alias("stretch"),
        turn.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _compute_chunk_stats(chunked_turns: DataFrame) -> DataFrame:
    """Compute each chunk's ``size``, offset (``before``), conversation length and system prompt."""
    system_prompt = F.when(F.col("role") == "system", F.col("text")).alias("system")
    chunk_sizes = chunked_turns.groupBy("stretch").agg(
        F.count("*").alias("size"),
        F.min(F.struct("turn", "role", system_prompt)).alias("opening"),
    )
    conversation_window = Window.partitionBy("conv_id")
    cumulative_window = conversation_window.orderBy("number")
    return chunk_sizes.select("*", "stretch.*").select(
        *("stretch", "size"),
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("before"),
        F.sum("size").over(conversation_window).alias("conversation_turns"),
        F.first("opening.system").over(cumulative_window).alias("system"),
    )


def _placed(
    chunked_turns: DataFrame, chunk_stats: DataFrame, size: int, overlap: int
) -> DataFrame:
    """Add each turn's ``position`` and emit one row per segment containing it, keyed by ``start``."""
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    position = F.col("position")
    start = position - position % size
    next_start = F.when(position % size >= size - overlap, start + size)
    return (
        chunked_turns.withColumn("rank", F.row_number().over(chunk_window))
        .join(chunk_stats, "stretch")
        .withColumn("position", F.col("before") + F.col("rank") - 1)
        .withColumn("start", F.explode(F.array_compact(F.array(start, next_start))))
    )


def _collect_boundary_turns(
    boundary_turns: DataFrame, chunk_stats: DataFrame, size: int
) -> DataFrame:
    """Collect the turns that each chunk's first and last segments need from other chunks."""
    is_multi_chunk = F.col("size") < F.col("conversation_turns")
    conversation_key = F.struct("stretch.conv_id").alias("conversation")
    segment_starts = F.expr(
        f"sequence(before - before % {size}, before + size - 1, {size})"
    )
    segment_to_chunk = (
        chunk_stats.filter(is_multi_chunk)
        .withColumn("start", F.explode(segment_starts))
        .filter("start >= before")
        .select(conversation_key, "start", "stretch")
    )
    return (
        boundary_turns.filter(is_multi_chunk)
        .select(conversation_key, "start", "turn")
        .join(segment_to_chunk, ["conversation", "start"])
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("start", "turn")).alias("guests"))
    )
