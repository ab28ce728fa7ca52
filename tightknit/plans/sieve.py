"""Bloom filters that discard most non-matching pairs before a join shuffles them.

The filters have no false negatives, and the subsequent join removes the false positives.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.plans.joins import ROWS_PER_PARTITION, union
from tightknit.plans.staging import SizedFrame, release_staged_tables, stage
from tightknit.settings import BROADCAST_BYTES

# These values give a false positive rate of about 2%.
_PAIRS_PER_WORD = 6
_BITS_PER_PAIR = 4

_WORDS_PER_BLOCK = 256
_BLOCK_BYTES = 8 * (_WORDS_PER_BLOCK + 5)

PairPredicate = Callable[[Column], Column]


def apply_bloom_filter(
    rows: DataFrame,
    id_col: Column | str,
    pairs: DataFrame,
    n_pairs: int,
    filter_fn: Callable[[DataFrame, PairPredicate], DataFrame],
) -> DataFrame:
    """Build a Bloom filter from ``pairs`` and apply ``filter_fn(rows, might_contain)``.

    ``might_contain(nbr)`` is false only if ``(id_col, nbr)`` is not in ``pairs``, which has ``n_pairs`` rows of
    ``(id, nbr)``. The ids are sharded so that each shard's filter fits within the broadcast limit, and ``rows`` is
    scanned once per shard. If the limit is too small for a single block, ``rows`` is returned unchanged.
    """
    max_blocks = BROADCAST_BYTES.get(rows.sparkSession) // _BLOCK_BYTES
    if max_blocks < 1:
        return rows
    total_blocks = max(1, math.ceil(n_pairs / (_PAIRS_PER_WORD * _WORDS_PER_BLOCK)))
    n_shards = math.ceil(total_blocks / max_blocks)
    blocks_per_shard = math.ceil(total_blocks / n_shards)
    probe_id = (F.col(id_col) if isinstance(id_col, str) else id_col).cast("bigint")
    pairs = pairs.selectExpr("bigint(id) AS id", "bigint(nbr) AS nbr")

    def hash_to_block(node_id: Column) -> Column:
        return F.pmod(F.xxhash64(node_id), F.lit(n_shards * blocks_per_shard))

    def might_contain(nbr: Column) -> Column:
        word, *bits = _bloom_positions(probe_id, nbr.cast("bigint"))
        return functools.reduce(
            operator.and_,
            [F.getbit(F.get("sieve_words", word), bit) == 1 for bit in bits],
        )

    filtered_shards = []
    for first_block in range(0, n_shards * blocks_per_shard, blocks_per_shard):
        last_block = first_block + blocks_per_shard - 1
        shard_pairs = pairs.withColumn("sieve_block", hash_to_block(F.col("id"))).where(
            F.col("sieve_block").between(first_block, last_block)
        )
        blocks = stage(_blocks(shard_pairs, first_block, blocks_per_shard))
        shard_rows = rows.where(
            hash_to_block(probe_id).between(first_block, last_block)
        )
        joined = shard_rows.join(
            F.broadcast(blocks.df), hash_to_block(probe_id) == F.col("sieve_block")
        )
        filtered_shards.append(
            stage(filter_fn(joined, might_contain).select(*rows.columns)).df
        )
        release_staged_tables(blocks)
    return union(filtered_shards)


def bloom_filter_edges(edges: DataFrame, pairs: SizedFrame) -> DataFrame:
    """Return the edges whose ``(src, dst)`` is in ``pairs``, plus any false positives."""
    # Hash both endpoints so that a hub's pairs do not saturate a single block.
    key = F.expr("xxhash64(bigint(src), bigint(dst))")
    keyed_pairs = pairs.df.select(key.alias("id"), F.col("dst").alias("nbr"))
    return apply_bloom_filter(
        edges,
        key,
        keyed_pairs,
        pairs.n_rows,
        lambda rows, might_contain: rows.where(might_contain(F.col("dst"))),
    )


def _bloom_positions(node_id: Column, nbr: Column) -> list[Column]:
    """Return a pair's word index within its block, followed by its bit positions within that word."""
    bits = [F.hash(F.lit(seed), nbr).bitwiseAND(63) for seed in range(_BITS_PER_PAIR)]
    return [F.hash(node_id, nbr).bitwiseAND(_WORDS_PER_BLOCK - 1), *bits]


def _blocks(pairs: DataFrame, first_block: int, n_blocks: int) -> DataFrame:
    """Build ``(sieve_block, sieve_words)`` for every Bloom filter block in a shard, including empty blocks."""
    spark = pairs.sparkSession
    word, *bits = _bloom_positions(F.col("id"), F.col("nbr"))
    bit_masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit) for bit in bits
    ]
    pair_masks = pairs.select(
        "sieve_block",
        word.alias("word"),
        functools.reduce(Column.bitwiseOR, bit_masks).alias("mask"),
    )
    zero_masks = spark.range(first_block, first_block + n_blocks).selectExpr(
        "id AS sieve_block",
        f"explode(sequence(0, {_WORDS_PER_BLOCK - 1})) AS word",
        "0L AS mask",
    )
    n_expected_pairs = n_blocks * _WORDS_PER_BLOCK * _PAIRS_PER_WORD
    return (
        union([pair_masks, zero_masks])
        .repartition(math.ceil(n_expected_pairs / ROWS_PER_PARTITION), "sieve_block")
        .groupBy("sieve_block", "word")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("sieve_block")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "mask")))["mask"].alias(
                "sieve_words"
            )
        )
    )
