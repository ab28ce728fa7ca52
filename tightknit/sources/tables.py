"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.functions.nodes import NODE

SCHEMAS = {
    "edge_log": "src bigint, dst bigint, seen_at timestamp, loaded_at timestamp",
    "edge_changes": "change_id bigint, op string, src bigint, dst bigint, changed_at timestamp",
    "edge_lines": "graph_name string, file_name string, line_no bigint, line string",
    "neighbor_lists": f"list_id bigint, anchor {NODE}, nbrs array<{NODE}>",
    "pair_anchors": f"record_id bigint, lo {NODE}, hi {NODE}, anchors array<{NODE}>",
    "graph_nodes": "node_id bigint, district string, is_spam boolean, holdout boolean",
    "memberships": "group_id bigint, node_id bigint, joined_at timestamp",
    "candidate_pairs": "pair_id bigint, node_a bigint, node_b bigint, accepted boolean, holdout boolean",
    "watch_nodes": "node_id bigint, added_at timestamp",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def quarantine_schema(name: str) -> str:
    """Return the schema of a table's rejected rows."""
    return f"{SCHEMAS[name]}, reason string"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def checksum_aggregates(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return aggregates for the row count and the sum of row hashes.

    Both are independent of row order and file layout, and additive across groups.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*columns, *[F.col(column).isNull() for column in columns])
    return F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))


def content_digest(n_rows: Column, hash_sum: Column) -> Column:
    """Build a short digest string from the results of ``checksum_aggregates``."""
    return F.format_string("%d-%016x", n_rows, F.xxhash64(hash_sum))


def fingerprint(df: DataFrame) -> str:
    """Compute the ``content_digest`` of a whole table in a single scan."""
    return df.agg(content_digest(*checksum_aggregates(df.columns))).first()[0]
