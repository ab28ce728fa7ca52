"""Many-to-one joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tightknit.plans.staging import SizedFrame, row_bytes, stage
from tightknit.settings import BROADCAST_BYTES, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
ROWS_PER_PARTITION = 1_000_000

# Keys with a count at or below this threshold are never worth salting.
MIN_HOT_COUNT = 8


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys, each with ``n_salts``, the number of partitions to spread it over.

    ``salts`` is None if no key is hot. If ``ends`` is set, ``salts`` lists ids instead, and a composite key is hot
    when each of those columns contains a listed id.
    """

    salts: DataFrame | None
    ends: tuple[str, ...] = ()

    def at_all(self, *id_cols: str) -> HotKeys:
        """Apply these hot ids to a composite key, assuming its frequency is at most the count of its rarest id."""
        return HotKeys(self.salts, id_cols)

    def keyed_by(self, column: str) -> HotKeys:
        """Return the same hot keys with ``id`` renamed to ``column``."""
        return (
            self
            if self.salts is None
            else HotKeys(self.salts.withColumnRenamed("id", column))
        )

    def join_keys(self, keys: list[str]) -> list[str]:
        """Return the columns to join and partition on, including ``salt`` if any key is hot."""
        return keys if self.salts is None else [*keys, "salt"]

    def add_to(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Add an ``n_salts`` column with each key's salt count, which is 1 unless the key is hot."""
        if not self.ends:
            return rows.join(F.broadcast(self.salts), keys, "left").fillna(
                1, ["n_salts"]
            )
        for id_col in self.ends:
            rows = rows.join(
                F.broadcast(self.salts.toDF(id_col, f"{id_col}_salts")), id_col, "left"
            )
        salt_count_cols = [f"{id_col}_salts" for id_col in self.ends]
        return (
            rows.fillna(1, salt_count_cols)
            .withColumn("n_salts", F.least(*salt_count_cols))
            .drop(*salt_count_cols)
        )


# For rows whose keys are unique or otherwise known to be evenly distributed.
NO_SKEW = HotKeys(None)


def fits_broadcast(table: SizedFrame) -> bool:
    """Return whether the table's measured size is within the broadcast limit."""
    return table.n_bytes <= BROADCAST_BYTES.get(table.df.sparkSession)


def split_by_frequency(
    table: SizedFrame, count_col: str
) -> tuple[SizedFrame, SizedFrame]:
    """Split a table into the highest-count rows that fit within the broadcast limit and the remaining rows.

    Every count in the first part exceeds those in the second. The driver collects one row per distinct count, and
    counts that sum to n have fewer than sqrt(2n) distinct values.
    """
    histogram = (
        table.df.groupBy(count_col)
        .agg(F.count("*"), F.sum(row_bytes(table.df.schema)))
        .collect()
    )
    max_bytes = BROADCAST_BYTES.get(table.df.sparkSession)
    n_rows = 0
    n_bytes = 0
    threshold = -1
    for frequency, group_rows, group_bytes in sorted(histogram, reverse=True):
        if n_bytes + group_bytes > max_bytes:
            threshold = frequency
            break
        n_rows = n_rows + group_rows
        n_bytes = n_bytes + group_bytes
    is_frequent = F.col(count_col) > threshold
    remaining = SizedFrame(
        table.df.where(~is_frequent), table.n_rows - n_rows, table.n_bytes - n_bytes
    )
    return SizedFrame(table.df.where(is_frequent), n_rows, n_bytes), remaining


def count_metrics(count_col: str) -> dict[str, Column]:
    """Return the aggregates of a count column that ``find_hot_keys`` requires."""
    return {"total": F.sum(count_col), "largest": F.max(count_col)}


def stage_counts(counts: DataFrame, count_col: str, **metrics: Column) -> SizedFrame:
    """Stage a table of per-key counts and collect its ``count_metrics``."""
    return stage(counts, **count_metrics(count_col), **metrics)


def find_hot_keys(counts: SizedFrame, count_col: str) -> HotKeys:
    """Find the keys that would fill more than an eighth of an average shuffle partition.

    There are fewer than eight per partition regardless of data size, so they can always be broadcast.
    """
    threshold = max(
        (counts.metrics["total"] or 0)
        / (8 * get_shuffle_partitions(counts.df.sparkSession)),
        MIN_HOT_COUNT,
    )
    if (counts.metrics["largest"] or 0) <= threshold:
        return NO_SKEW
    return HotKeys(
        counts.df.where(F.col(count_col) > threshold)
        .withColumn("n_salts", F.ceil(F.col(count_col) / threshold))
        .drop(count_col)
    )


def estimate_expanded_hot_keys(
    expand: Callable[[DataFrame], DataFrame],
    source: DataFrame,
    keys: Sequence[str],
    table: SizedFrame,
) -> HotKeys:
    """Estimate the hot keys for a ``lookup`` of ``expand(source)`` in ``table`` by expanding only a sample."""
    if fits_broadcast(table):
        return NO_SKEW
    sample = expand(source.sample(SAMPLE_FRACTION, seed=0))
    return find_hot_keys(stage_counts(sample.groupBy(*keys).count(), "count"), "count")


def lookup(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table without skew.

    A table within the broadcast limit is broadcast. Otherwise both sides are shuffled, with the rows of each hot
    key salted across several partitions and its lookup row replicated to each. If ``hot`` is omitted, the hot keys
    are estimated from a sample, which evaluates ``rows`` twice. Pass it unless ``rows`` is materialised or cheap.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table.df), keys, how)
    return shuffled_lookup(
        rows,
        table,
        keys,
        hot or estimate_expanded_hot_keys(lambda df: df, rows, keys, table),
        how,
    )


def shuffled_lookup(
    rows: DataFrame,
    table: SizedFrame,
    keys: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Run a ``lookup`` as a shuffle join, for similarly sized inputs where broadcasting has no benefit."""
    return _join_salted(_add_salt(rows, list(keys), hot), table, list(keys), how, hot)


@contextmanager
def repeated_lookup(
    rows: DataFrame, like: SizedFrame, keys: Sequence[str], hot: HotKeys
) -> Iterator[Callable[[SizedFrame], DataFrame]]:
    """Yield a function that joins the same rows to successive lookup tables the size of ``like``.

    Above the broadcast limit, the rows are salted, partitioned and cached once, so that each lookup shuffles
    only its table. Lost cache partitions are recomputed from ``rows``.
    """
    keys = list(keys)
    if fits_broadcast(like):
        yield lambda table: lookup(rows, table, keys)
        return
    cached = repartition_for_compute(
        _add_salt(rows, keys, hot), *hot.join_keys(keys)
    ).persist()
    try:
        yield lambda table: _join_salted(cached, table, keys, "inner", hot)
    finally:
        cached.unpersist()


def attach(
    rows: DataFrame,
    table: SizedFrame,
    id_cols: Sequence[str],
    how: str = "inner",
    scope: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each id column to a table keyed by ``id``, adding every value column ``x`` as ``<id_col>_x``."""
    value_cols = [column for column in table.df.columns if column not in ("id", *scope)]
    ids = F.explode(F.array(*id_cols)).alias("id")
    hot = hot or estimate_expanded_hot_keys(
        lambda sample: sample.select(*scope, ids), rows, [*scope, "id"], table
    )

    def join_on_column(result: DataFrame, id_col: str) -> DataFrame:
        keys = [*scope, id_col]
        prefixed = table.renamed(
            {"id": id_col, **{column: f"{id_col}_{column}" for column in value_cols}}
        )
        return lookup(result, prefixed, keys, how, hot.keyed_by(id_col))

    return functools.reduce(join_on_column, id_cols, rows)


def attach_with_partial_broadcast(
    rows: DataFrame,
    table: SizedFrame,
    count_col: str,
    id_cols: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Run an inner ``attach`` on materialised rows, where the table's ``count_col`` holds each id's frequency in them.

    Above the broadcast limit, the most frequent ids (see ``split_by_frequency``) are still broadcast, and rows that
    reference only those ids are not shuffled.
    """
    frequent = (
        None if fits_broadcast(table) else split_by_frequency(table, count_col)[0]
    )
    if not frequent or not frequent.n_rows:
        return attach(rows, table, id_cols, hot=hot)
    broadcast_joined = attach(rows, frequent, id_cols, "left")
    is_matched = F.expr(
        " AND ".join(f"{id_col}_{count_col} IS NOT NULL" for id_col in id_cols)
    )
    shuffle_joined = attach(
        broadcast_joined.where(~is_matched).select(*rows.columns),
        table,
        id_cols,
        hot=hot,
    )
    return broadcast_joined.where(is_matched).unionByName(shuffle_joined)


def stage_if_shuffled(joined: DataFrame, table: SizedFrame) -> DataFrame:
    """Stage a lookup result for reuse if recomputing the join with ``table`` would require a shuffle."""
    return joined if fits_broadcast(table) else stage(joined).df


def repartition_with_salt(rows: DataFrame, column: str, hot: HotKeys) -> DataFrame:
    """Repartition by an id column, spreading each hot id over its ``n_salts`` partitions."""
    return (
        _add_salt(rows, [column], hot.keyed_by(column))
        .repartition(*hot.join_keys([column]))
        .drop("salt")
    )


def repartition_for_compute(
    rows: DataFrame, *keys: Column | str, n_rows: int | None = None
) -> DataFrame:
    """Repartition rows that are far more expensive to process than their size suggests.

    The partition count is explicit so that adaptive query execution does not coalesce them. It is the session's
    shuffle partition count, or fewer if ``n_rows`` is small enough for the available cores.
    """
    spark = rows.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    if n_rows is not None:
        n_partitions = min(
            n_partitions,
            max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_PARTITION),
        )
    return rows.repartition(n_partitions, *keys)


def filter_new_rows(
    rows: SizedFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Both inputs must be unique by key.

    If ``rows`` can be broadcast, ``existing`` is scanned without a shuffle.
    """
    keys = list(keys)
    if not fits_broadcast(rows):
        return rows.df.join(existing.select(*keys).hint("merge"), keys, "left_anti")
    # Keys are unique in ``existing``, so the number of matches is bounded by the size of ``rows``.
    matched_keys = rows.bounding(
        lookup(existing.select(*keys), rows.select(*keys), keys, "left_semi")
    )
    return lookup(rows.df, matched_keys, keys, "left_anti")


def union(frames: Iterable[DataFrame]) -> DataFrame:
    """Union by name, with nulls for missing columns. Grouping the result replaces a chain of outer joins."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), frames
    )


def _add_salt(rows: DataFrame, keys: list[str], hot: HotKeys) -> DataFrame:
    if hot.salts is None:
        return rows
    # The partition id spreads out duplicate rows. The salt ignores row order, so it is stable across task retries.
    hash_cols = [
        column.name
        for column in rows.schema
        if isinstance(column.dataType, (IntegralType, StructType))
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), F.col("n_salts"))
    return hot.add_to(rows, keys).withColumn("salt", salt).drop("n_salts")


def _join_salted(
    salted: DataFrame, table: SizedFrame, keys: list[str], how: str, hot: HotKeys
) -> DataFrame:
    replicated = table.df
    if hot.salts is not None:
        replicated = (
            hot.add_to(replicated, keys)
            .selectExpr("*", "explode(sequence(0, n_salts - 1)) AS salt")
            .drop("n_salts")
        )
    return salted.join(
        replicated.hint(_choose_shuffle_join_hint(table)), hot.join_keys(keys), how
    ).drop("salt")


def _choose_shuffle_join_hint(table: SizedFrame) -> str:
    """Choose a shuffle hash join if the table's partitions fit in memory, or else a sort-merge join, which can spill."""
    spark = table.df.sparkSession
    return (
        "shuffle_hash"
        if table.n_bytes <= BROADCAST_BYTES.get(spark) * get_shuffle_partitions(spark)
        else "merge"
    )
