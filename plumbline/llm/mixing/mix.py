"""Pack each source's tokens into blocks and join the blocks to their sampled shard slots."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.values import make_struct
from plumbline.llm.mixing.draws import sample_slots
from plumbline.llm.mixing.targets import Weights, with_targets
from plumbline.operators.joins import join_counted
from plumbline.scratch import Staged, get_shuffle_partitions, stage


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. ``blocks`` returns the training data; ``usage`` reports token usage."""

    contents: DataFrame
    tokenize: Callable[[Column], Column]
    sizes: DataFrame
    sources: Staged
    slots: DataFrame
    block_tokens: int

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with ``source``, ``tokens`` and ``doc_ids``.

        Token arrays are twice the size of the raw text, so documents are tokenized only after
        they reach their partition, and their segments are shuffled to the blocks as strings.
        """

        def slice_segment(block: Column) -> Column:
            start, end = self._within(block)
            offset_in_doc = block * self.block_tokens + start - F.col("offset")
            tokens = F.slice(
                "tokens", (offset_in_doc + 1).cast("int"), (end - start).cast("int")
            )
            serialized = F.array_join(tokens.cast("array<string>"), " ")
            return make_struct(block=block, start=start, tokens=serialized)

        segments = F.array_sort(F.collect_list(F.struct("start", "doc_id", "tokens")))
        used_segments = F.filter(
            "pieces", lambda segment: segment["start"] < F.col("length")
        )
        positioned_df = self._placed(
            self.contents, lambda df: _tokenize_documents(df, self.tokenize)
        )
        tokens = F.split(F.array_join("pieces.tokens", " "), " ")
        tokens = F.slice(tokens, 1, F.col("length").cast("int"))
        return (
            positioned_df.filter(F.col("size") > 0)
            .select(
                "stream",
                "source",
                "doc_id",
                F.inline(F.transform(self._blocks(), slice_segment)),
            )
            .repartition("stream", "block")
            .groupBy("stream", "block", "source")
            .agg(segments.alias("pieces"))
            .join(self.slots, ["stream", "block"])
            .select(
                *("shard", "slot", "source"),
                used_segments["doc_id"].alias("doc_ids"),
                tokens.cast(dict(positioned_df.dtypes)["tokens"]).alias("tokens"),
            )
        )

    def usage(self) -> DataFrame:
        """Return token usage for each input row, without reading the text.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` counts the document's tokens across all blocks, including repeats.
        """
        start, end = self._within(F.col("block"))
        tokens_used = F.greatest(
            F.least(end, F.coalesce("length", F.lit(0))) - start, F.lit(0)
        )
        usage_df = (
            self._placed(self.sizes)
            .withColumn("block", F.explode(self._blocks()))
            .join(self.slots, ["stream", "block"], "left")
            .groupBy("stream", "bucket", "place", "doc_id", "size")
            .agg(F.sum(tokens_used).alias("taken"))
        )
        return join_counted(usage_df, self.sources, "stream", "documents").select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _placed(
        self, df: DataFrame, add_size: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Apply ``add_size``, then add each document's token ``offset`` within its source.

        Documents are ordered by the ``draw`` hash, whose leading bits split a source into buckets
        with independently computed prefix sums. Offsets do not depend on the number of buckets.
        """
        bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
        bucket = F.shiftright("draw", 64 - bucket_bits).alias("bucket")
        bucket_sizes_df = self.sizes.groupBy("stream", bucket).agg(
            F.sum("size").alias("size")
        )
        bucket_offset = F.sum("size").over(
            Window.partitionBy("stream").orderBy("bucket")
        ) - F.col("size")
        bucket_offsets_df = bucket_sizes_df.select(
            "stream", "bucket", bucket_offset.alias("offset")
        )

        bucket_window = Window.partitionBy("stream", "bucket").orderBy(
            "draw", "doc_id", "size"
        )
        running_window = bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            add_size(
                df.select("*", bucket).join(bucket_offsets_df, ["stream", "bucket"])
            )
            .withColumn(
                "offset",
                F.col("offset") + F.sum("size").over(running_window) - F.col("size"),
            )
            .withColumn("place", F.row_number().over(bucket_window))
        )

    def _blocks(self) -> Column:
        """Return the block ids a document spans. Empty documents get a salted negative id."""
        first_block = _integer_divide(F.col("offset"), self.block_tokens)
        last_block = _integer_divide(
            F.col("offset") + F.col("size") - 1, self.block_tokens
        )
        salted_sentinel = F.array(-1 - F.pmod("draw", F.lit(2**31)))
        return F.when(F.col("size") > 0, F.sequence(first_block, last_block)).otherwise(
            salted_sentinel
        )

    def _within(self, block: Column) -> tuple[Column, Column]:
        """Return the start and end offsets of a document's tokens within a block."""
        start = F.col("offset") - block * self.block_tokens
        return F.greatest(start, F.lit(0)), F.least(
            start + F.col("size"), F.lit(self.block_tokens)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    content: str = "text",
    tokenize: Callable[[Column], Column] = words,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus token count, allocated to sources by weight.

    ``weights`` maps each ``source`` to its weight, and unlisted sources are excluded. A list of
    weights is instead assigned cyclically to the sources in name order. No document is used more
    than ``max_epochs`` times. ``tokenize`` converts the ``content`` column to an array of integers
    or of strings without spaces.

    Each source contributes its target, rounded to a whole token. Blocks have ``block_tokens``
    tokens, except the last block of each epoch and the block that reaches the target. All shards
    but the last have ``shard_blocks`` blocks. The same seed produces the same mix on any cluster.

    A null source is treated as a separate source and sorts last. Null or empty text has size 0,
    and long text spans as many blocks as needed. All rows are included, even duplicates and those
    with a null id. Other columns are ignored. Empty input produces an empty mix.
    """
    source = F.col("source").cast("string")
    contents_df = docs.select(
        "doc_id",
        source.alias("source"),
        # JSON-encode the source to get a non-null join key.
        F.to_json(F.array(source)).alias("stream"),
        F.xxhash64("doc_id", content, F.lit(seed)).alias("draw"),
        F.col(content).alias("content"),
    )
    sizes_df = stage(_tokenize_documents(contents_df, tokenize).drop("tokens")).rows

    totals_df = sizes_df.groupBy("stream", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = stage(
        _with_quotas(
            with_targets(totals_df, weights, volume, max_epochs), block_tokens
        ),
        draws=F.sum("draws"),
        documents=F.sum("documents"),
    )
    # Materialize the slots. Otherwise Spark estimates their size from the much smaller sources
    # table and broadcasts them.
    slots_df = stage(sample_slots(sources, block_tokens, shard_blocks, seed)).rows
    return MixPlan(
        contents_df, tokenize, sizes_df.drop("source"), sources, slots_df, block_tokens
    )


def _tokenize_documents(
    df: DataFrame, tokenize: Callable[[Column], Column]
) -> DataFrame:
    tokenized_df = df.withColumn("tokens", tokenize(F.col("content"))).drop("content")
    return tokenized_df.withColumn(
        "size", F.coalesce(F.array_size("tokens"), F.lit(0)).cast("bigint")
    )


def _with_quotas(sources_df: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's token ``quota`` and the number of block ``draws`` needed to fill it."""

    def num_blocks(num_tokens: Column) -> Column:
        return _integer_divide(num_tokens + block_tokens - 1, block_tokens)

    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("bigint")
    draws = _integer_divide(quota, size) * num_blocks(size) + num_blocks(quota % size)
    return sources_df.withColumns({"quota": quota, "draws": draws})
