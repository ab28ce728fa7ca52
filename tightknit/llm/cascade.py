"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level stores the member keys, the second stores the first level's false positives, the third stores the
members that are false positives of the second, and so on until a level has none. Lookups are exact for every key in
the universe that the cascade was built over. See Larisch et al., "CRLite" (2017). Only SQL functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.llm.frames import workspace
from tightknit.plans.staging import SizedFrame, stage


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with its bits packed into 64-bit ``words``. Each cascade level hashes with its own ``seed``."""

    words: tuple[int, ...]
    n_hashes: int
    seed: int

    def might_contain(self, key: Column) -> Column:
        # A single string literal takes only one JVM call, and the optimiser constant-folds it into an array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        positions = _bit_positions(key, self.n_hashes, self.seed, len(self.words))
        return F.forall(
            positions,
            lambda pos: F.bit_get(F.get(words, F.shiftright(pos, 6)), pos % 64) == 1,
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    """A sequence of Bloom filters that alternately store member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe. A key first rejected by a non-member level is a member."""
        in_level = F.lit(False)
        for level in reversed(self.levels):
            in_level = level.might_contain(key) & ~in_level
        return in_level


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    error_rate: float = 0.01,
    max_bytes: int = 32 << 20,
) -> BloomFilterCascade:
    """Build a cascade that separates the ``key`` values in ``members`` from the rest of ``universe``.

    Duplicate keys are allowed. ``error_rate`` is the false positive rate per level. The first level's rate is lowered
    so that its expected false positives do not outnumber the members, which makes the size linear in the member count
    and only logarithmic in the universe size. Each level's size is checked before it is collected to the driver, and
    ``ValueError`` is raised if the cascade would exceed ``max_bytes``.
    """
    if not 0 < error_rate <= 0.5:
        raise ValueError("error_rate must be above 0 and at most 0.5")
    with workspace(members.sparkSession):
        level_keys = stage(members.select("key").distinct())
        if not level_keys.n_rows:
            return BloomFilterCascade(())
        levels = [
            _build_bloom_filter(
                level_keys,
                min(error_rate, level_keys.n_rows / max(universe.count(), 1)),
                0,
                max_bytes,
            )
        ]
        candidates = universe.where(levels[0].might_contain(F.col("key"))).select(
            "key", F.lit(False).alias("is_listed")
        )
        grouped_by_key = candidates.union(
            level_keys.df.withColumn("is_listed", F.lit(True))
        ).groupBy("key")
        false_positives = stage(
            grouped_by_key.agg(F.max("is_listed").alias("is_listed"))
            .where("NOT is_listed")
            .select("key")
        )
        while false_positives.n_rows:
            remaining_bytes = max_bytes - 8 * sum(len(level.words) for level in levels)
            levels.append(
                _build_bloom_filter(
                    false_positives, error_rate, len(levels), remaining_bytes
                )
            )
            level_keys, false_positives = false_positives, stage(
                level_keys.df.where(levels[-1].might_contain(F.col("key")))
            )
    return BloomFilterCascade(tuple(levels))


def build_filter(
    members: DataFrame, error_rate: float = 0.01, max_bytes: int = 32 << 20
) -> BloomFilter:
    """Build a single Bloom filter over the ``key`` values, with a seed that no cascade level uses.

    Raises ``ValueError`` if the filter would exceed ``max_bytes``.
    """
    with workspace(members.sparkSession):
        return _build_bloom_filter(
            stage(members.select("key").distinct()), error_rate, -1, max_bytes
        )


def _build_bloom_filter(
    keys: SizedFrame, error_rate: float, seed: int, max_bytes: int
) -> BloomFilter:
    n_hashes = round(-math.log2(error_rate))
    n_words = max(math.ceil(keys.n_rows * n_hashes / math.log(2) / 64), 1)
    if 8 * n_words > max_bytes:
        raise ValueError(
            f"a filter of {keys.n_rows} keys needs {8 * n_words} bytes, and {max_bytes} are left"
        )
    positions = keys.df.select(
        F.explode(_bit_positions(F.col("key"), n_hashes, seed, n_words)).alias("bit")
    )
    words_by_index = dict(
        positions.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64))"))
        .collect()
    )
    return BloomFilter(
        tuple(words_by_index.get(index, 0) for index in range(n_words)), n_hashes, seed
    )


def _bit_positions(key: Column, n_hashes: int, seed: int, n_words: int) -> Column:
    hash_indices = F.sequence(F.lit(1), F.lit(n_hashes))
    return F.transform(
        hash_indices,
        lambda i: F.pmod(F.xxhash64(F.lit(seed), i, key), F.lit(64 * n_words)).cast(
            "int"
        ),
    )
