"""Parquet tables with atomic batch commits, where each batch is applied at most once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.numbers import totals
from tightknit.plans.folders import resolve_hadoop_path, list_names, touch
from tightknit.plans.staging import SizedFrame, measure_table, stage, write_measured
from tightknit.settings import BUCKET_ROWS

TableWriter = Callable[[str, DataFrame | SizedFrame], SizedFrame]

_BUCKET_PREFIX = "bucket="


@dataclass(frozen=True)
class Table:
    """A table definition. ``merge`` reduces rows across batches to one per key; without it, the table is append-only.

    If ``key`` is set, large versions are hash-bucketed on those columns, which must not be skewed. Tables without a
    key are sorted by their first column during compaction, so that filters on that column can skip files.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    key: Sequence[str] = ()


def merge_by_sum(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that groups by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *totals(name for name in df.columns if name not in keys)
    )


class _Commit(NamedTuple):
    version: str
    kind: str
    label: str


class _LiveVersion(NamedTuple):
    """A live version and its tier, the number of compactions its rows have been through."""

    version: str
    tier: int


class BatchStore:
    """A group of versioned tables with a single writer.

    Each batch writes only its own rows, to ``<table>/<version>``, so write cost is independent of table size. An empty
    marker file in ``commits`` then records the batch and makes its rows visible. Uncommitted rows are never read.
    When a tier has more than ``compact_after`` versions, they are compacted into one version of the next tier. This
    keeps both read amplification (versions opened per read) and write amplification (rewrites per row) logarithmic
    in the number of batches.

    Superseded versions stay readable until the next compaction, which deletes only those written by this instance.
    Versions left by an earlier run are never deleted; ``obsolete`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, Table],
        compact_after: int = 7,
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.compact_after = compact_after
        self._pinned: list[_Commit] | None = None
        self._written: set[str] = set()
        self._buckets: dict[str, set[int]] = {}

    def applied(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [
            unquote(commit.label)
            for commit in self._commits()
            if commit.kind == "batch"
        ]

    def parts(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """Read a table's unmerged rows. If ``keys`` is given, prune the buckets that cannot contain those keys."""
        paths = self._paths(name, self._live())
        buckets_by_path = (
            {}
            if keys is None
            else {path: ids for path in paths if (ids := self._buckets_of(path))}
        )
        if buckets_by_path:
            depths = {
                path: max(ids).bit_length() - 1 for path, ids in buckets_by_path.items()
            }
            max_depth = max(depths.values())
            # Collects at most one row per bucket of the largest version.
            key_buckets = [
                row[0]
                for row in keys.select(_bucket_id(self.tables[name].key, max_depth))
                .distinct()
                .collect()
            ]
            paths = [path for path in paths if path not in buckets_by_path]
            for path, ids in buckets_by_path.items():
                needed = ids & {
                    bucket >> max_depth - depths[path] for bucket in key_buckets
                }
                paths += (
                    [path]
                    if needed == ids
                    else [
                        f"{path}/{_BUCKET_PREFIX}{bucket}" for bucket in sorted(needed)
                    ]
                )
        return self._scan(name, paths)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self._merged(name, self._live())

    @contextmanager
    def batch(self, batch_id: str) -> Iterator[TableWriter]:
        """Yield ``write(name, rows)``, to be called at most once per table, and commit if the block exits normally.

        Rows for a keyed table are staged first, unless passed as a ``SizedFrame``, which already bounds the row count.
        """
        # With a single writer, the commit log can be cached for the whole batch.
        self._pinned = self._commits()
        version = self._next_version()
        pending_tables = set(self.tables)

        def write(name: str, rows: DataFrame | SizedFrame) -> SizedFrame:
            pending_tables.remove(name)
            if isinstance(rows, DataFrame) and self.tables[name].key:
                rows = stage(rows)
            return self._write(
                name,
                version,
                *(
                    (rows.df, rows.n_rows)
                    if isinstance(rows, SizedFrame)
                    else (rows, 0)
                ),
            )

        try:
            if batch_id in self.applied():
                raise ValueError(f"batch {batch_id!r} has already been applied")
            yield write
        finally:
            self._pinned = None
        # Writing an empty version of the remaining tables also overwrites any output of an interrupted batch.
        for name in sorted(pending_tables):
            self._write(name, version, self._scan(name, []), 0)
        touch(
            self.spark,
            f"{self.folder}/commits/{version}.batch.{quote(batch_id, safe='')}",
        )
        while len(tier_versions := self._newest_tier()) > self.compact_after:
            self._rewrite(tier_versions)

    def compact(self) -> None:
        """Compact each table into a single version, applying its ``merge`` function if it has one."""
        if len(live_versions := self._live()) > 1:
            self._rewrite(live_versions)

    def obsolete(self) -> list[str]:
        """Return the paths of superseded versions that still exist. No later batch or read needs them."""
        replaced = {commit.version for commit in self._commits()} - {
            live.version for live in self._live()
        }
        folders = [f"{self.folder}/{name}" for name in self.tables]
        return [
            f"{folder}/{version}"
            for folder in folders
            for version in list_names(self.spark, folder)
            if version in replaced
        ]

    def _rewrite(self, live_versions: list[_LiveVersion]) -> None:
        version = self._next_version()
        expired_paths = self._written.intersection(self.obsolete())
        for name, spec in self.tables.items():
            df = self._merged(name, live_versions)
            if spec.key:
                n_rows = self._scan(name, self._paths(name, live_versions)).count()
                fits_one_bucket = n_rows <= BUCKET_ROWS.get(self.spark)
                self._write(
                    name, version, df.repartition(1) if fits_one_bucket else df, n_rows
                )
            else:
                self._write(
                    name, version, df.sort(df.columns[0], F.xxhash64(*df.columns)), 0
                )
        touch(
            self.spark,
            f"{self.folder}/commits/{version}.replaces_from.{live_versions[0].version}",
        )
        for path in expired_paths:
            fs, hadoop_path = resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)
            self._buckets.pop(path, None)

    def _write(
        self, name: str, version: str, df: DataFrame, max_rows: int
    ) -> SizedFrame:
        """Write a table version. For a keyed table, ``max_rows`` determines the number of buckets."""
        path = f"{self.folder}/{name}/{version}"
        key = self.tables[name].key
        depth = (max(max_rows - 1, 0) // BUCKET_ROWS.get(self.spark)).bit_length()
        if key and depth:
            writer = (
                df.withColumn("bucket", _bucket_id(key, depth))
                .repartition("bucket")
                .write.partitionBy("bucket")
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                path
            )
            written = measure_table(self._scan(name, [path]))
        else:
            written = write_measured(df, path)
        self._written.add(path)
        return written

    def _buckets_of(self, path: str) -> set[int]:
        """Return a committed version's bucket ids (empty if unbucketed). They never change, so they are cached."""
        if path not in self._buckets:
            bucket_dirs = [
                name
                for name in list_names(self.spark, path)
                if name.startswith(_BUCKET_PREFIX)
            ]
            self._buckets[path] = {
                int(name.removeprefix(_BUCKET_PREFIX)) for name in bucket_dirs
            }
        return self._buckets[path]

    def _commits(self) -> list[_Commit]:
        if self._pinned is not None:
            return self._pinned
        return [
            _Commit(*name.split(".", 2))
            for name in list_names(self.spark, f"{self.folder}/commits")
        ]

    def _next_version(self) -> str:
        return f"{len(self._commits()):010d}"

    def _live(self) -> list[_LiveVersion]:
        live_versions: list[_LiveVersion] = []
        for commit in self._commits():
            if commit.kind == "batch":
                live_versions.append(_LiveVersion(commit.version, 0))
            elif commit.kind == "replaces_from":
                start = [live.version for live in live_versions].index(commit.label)
                live_versions[start:] = [
                    _LiveVersion(commit.version, live_versions[start].tier + 1)
                ]
        return live_versions

    def _newest_tier(self) -> list[_LiveVersion]:
        live_versions = self._live()
        return [live for live in live_versions if live.tier == live_versions[-1].tier]

    def _merged(self, name: str, live_versions: list[_LiveVersion]) -> DataFrame:
        df = self._scan(name, self._paths(name, live_versions))
        merge = self.tables[name].merge
        is_compacted = len(live_versions) == 1 and live_versions[0].tier > 0
        return merge(df) if merge and not is_compacted else df

    def _paths(self, name: str, live_versions: list[_LiveVersion]) -> list[str]:
        return [f"{self.folder}/{name}/{live.version}" for live in live_versions]

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.tables[name].schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def _bucket_id(key_columns: Sequence[str], depth: int) -> Column:
    """Return the top ``depth`` bits of the key hash, prefixed with a 1 bit so that the id encodes the bucket count."""
    key_hash = F.xxhash64(*[F.col(column).cast("bigint") for column in key_columns])
    return F.shiftrightunsigned(key_hash, 64 - depth) + (1 << depth)
