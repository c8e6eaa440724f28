"""Assign a source block to each slot of each output shard.

Draws are numbered per source. For a source with ``b`` blocks, draw ``d`` belongs to epoch
``d // b`` and selects the block at index ``d % b`` of that epoch's permutation. A shard therefore
only needs the draw count and first draw index for each source.
"""

import hashlib
import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.common.arrays import mix64, ragged_indices
from plumbline.scratch import Staged, get_shuffle_partitions

# Branching factor for splitting shard ranges hierarchically, so no task processes all shards.
FAN_OUT = 256

_SHARES = (
    "stream string, source_size long, quota long, shard long, first long, draws long"
)
_SLOTS = "shard long, slot long, stream string, block long, length long"

_FEISTEL_PASSES = 4


def sample_slots(
    sources: Staged, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the sampled ``stream``, ``block`` and token ``length`` per ``shard`` and ``slot``."""
    num_shards = math.ceil((sources.metrics["draws"] or 0) / shard_blocks)
    zero = F.lit(0).cast("bigint")
    shares = sources.rows.filter(F.col("draws") > 0).select(
        "stream",
        "source_size",
        "quota",
        zero.alias("shard"),
        zero.alias("first"),
        "draws",
    )
    range_size = 1
    while range_size < num_shards:
        range_size *= FAN_OUT
    while range_size > 1:
        split_draws = partial(
            _split_shard_draws,
            run=range_size // FAN_OUT,
            shard_blocks=shard_blocks,
            seed=seed,
        )
        shares = _apply_per_shard(
            shares, math.ceil(num_shards / range_size), split_draws, _SHARES
        )
        range_size //= FAN_OUT
    return _apply_per_shard(
        shares,
        num_shards,
        partial(_fill_slots, block_tokens=block_tokens, seed=seed),
        _SLOTS,
    )


def _apply_per_shard(
    shares: DataFrame,
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    # Set the partition count explicitly because the output is much larger than the input.
    num_partitions = min(
        max(num_groups, 1), get_shuffle_partitions(shares.sparkSession)
    )
    grouped = shares.repartition(num_partitions, "shard").groupBy("shard")
    return grouped.applyInArrow(lambda group: func(group.sort_by("stream")), schema)


def _split_shard_draws(
    shares: pa.Table, run: int, shard_blocks: int, seed: int
) -> pa.Table:
    """Distribute a shard range's draws across subranges of ``run`` shards each."""
    shard = shares["shard"][0].as_py()
    rng = np.random.default_rng([seed, run, shard])
    first_draw = shares["first"].to_numpy()
    remaining = shares["draws"].to_numpy()
    tables = []
    while remaining.any():
        draws = sample_capped_multinomial(
            remaining, min(run * shard_blocks, remaining.sum()), rng
        )
        overrides = {
            "shard": np.full(len(draws), shard),
            "first": first_draw,
            "draws": draws,
        }
        columns = {
            name: overrides.get(name, shares[name]) for name in shares.column_names
        }
        tables.append(pa.table(columns).filter(draws > 0))
        shard = shard + run
        first_draw = first_draw + draws
        remaining = remaining - draws
    return pa.concat_tables(tables)


def sample_capped_multinomial(
    capacities: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts proportional to ``capacities``, resampling any overflow."""
    counts = np.zeros_like(capacities)
    while shortfall := num_samples - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _fill_slots(shares: pa.Table, block_tokens: int, seed: int) -> pa.Table:
    """Assign a source block to each slot of one shard.

    A source's partial block comes last in each epoch, and its final draw is truncated to its quota.
    """
    shard = shares["shard"][0].as_py()
    source_indices, draw_offsets = ragged_indices(shares["draws"].to_numpy())
    size, quota, first_draw = (
        shares[name].to_numpy()[source_indices]
        for name in ("source_size", "quota", "first")
    )
    epoch, index = np.divmod(first_draw + draw_offsets, -(-size // block_tokens))
    remaining_tokens = np.minimum(size, quota - epoch * size) - index * block_tokens

    seeded_names = (
        f"{seed} {stream}".encode() for stream in shares["stream"].to_pylist()
    )
    keys = np.frombuffer(
        b"".join(hashlib.sha256(name).digest()[:8] for name in seeded_names), "<u8"
    )
    block = index.copy()
    num_full_blocks = size // block_tokens
    is_full = index < num_full_blocks
    block[is_full] = permute(
        index[is_full],
        num_full_blocks[is_full],
        (keys[source_indices] + mix64(epoch))[is_full],
    )
    return pa.table(
        {
            "shard": np.full(len(source_indices), shard),
            "slot": np.random.default_rng([seed, 0, shard]).permutation(
                len(source_indices)
            ),
            "stream": shares["stream"].take(source_indices),
            "block": block,
            "length": np.minimum(remaining_tokens, block_tokens),
        }
    )


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle walking until the result is in
    range. No lookup table is materialized, so a source may have any number of blocks.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    value = index.astype(np.uint64)
    size = size.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        high = value[pending] >> bits
        low = value[pending] & mask
        for round_index in range(_FEISTEL_PASSES):
            high, low = (
                low,
                high ^ mix64(mix64(key[pending] + round_index) + low) & mask,
            )
        value[pending] = high << bits | low
        pending = pending[value[pending] >= size[pending]]
    return value.astype(np.int64)
