"""Exact URL allow/block rule matching using Bloom filter cascades, with no join on the pages table.

A URL's lookup keys are its host suffixes concatenated with its path prefixes, restricted to the shapes (host label
count and path length) that occur in the rules. Hosts are prefiltered with a Bloom filter, so most URLs generate no
keys regardless of the number of shapes. One cascade, built over the keys of all pages, identifies the keys that match
a rule. A second cascade, built over the rules, identifies the block rules. Only SQL functions are used.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tightknit.llm.cascade import BloomFilter, build_cascade, build_filter

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lower-casing A-Z. Empty if missing."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``. Empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str | None]]
) -> DataFrame:
    """Create a small ``(verdict, host, path)`` DataFrame without a Python worker. Read large rule lists from files."""
    rules_array = F.from_json(F.lit(json.dumps(list(rules))), "array<array<string>>")
    return spark.tvf.explode(rules_array).selectExpr(
        "col[0] AS verdict", "col[1] AS host", "col[2] AS path"
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    error_rate: float = 0.01,
    max_shapes: int = 10_000,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to each row based on its ``url``.

    A rule ``(verdict, host, path)`` matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties broken by the longer host, then by ``block``. If no rule matches, as
    for a null or malformed URL, ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty;
    a rule with a missing host or an unknown verdict raises ``ValueError``. Duplicate rows are preserved, empty input
    returns no rows, and URLs have no length limit. Existing columns with the four output names are overwritten, and
    all others pass through.
    """
    keyed_rules, shapes = _index_rules(rules, max_shapes)
    parsed_pages = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    keys = _keys(shapes, build_filter(keyed_rules.selectExpr("host AS key")))
    rule_cascade = build_cascade(
        keyed_rules, parsed_pages.select(F.explode(keys).alias("key")), error_rate
    )
    block_cascade = build_cascade(
        keyed_rules.where("verdict = 'block'"), keyed_rules, error_rate
    )

    # Shapes are sorted by host label count, so the index breaks length ties in favour of the longer host.
    matched_keys = F.filter(keys, rule_cascade.contains)
    ranked = F.transform(
        matched_keys,
        lambda key, index: F.struct(F.length(key), index, key.alias("key")),
    )
    verdict = (
        F.when(F.isnull("rule"), default)
        .when(block_cascade.contains(F.col("rule")), "block")
        .otherwise("allow")
    )
    return parsed_pages.withColumn("rule", F.array_max(ranked)["key"]).withColumn(
        "verdict", verdict
    )


def _index_rules(rules: DataFrame, max_shapes: int) -> tuple[DataFrame, Column]:
    """Validate the rules and return their ``(key, host, verdict)`` rows and shapes (path lengths per label count)."""
    rules = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
    )
    shape = F.when(is_valid, F.struct(F.size(F.split("host", r"\.")), F.length("path")))
    shapes = [row[0] for row in rules.select(shape).distinct().take(max_shapes + 1)]
    if None in shapes:
        raise ValueError(
            "each rule needs a verdict, allow or block, a host, and a path that is empty or starts with /"
        )
    if len(shapes) > max_shapes:
        raise ValueError(f"the rules have more than {max_shapes} shapes")
    by_label_count = groupby(sorted(shapes), key=lambda shape: shape[0])
    shapes_json = json.dumps(
        [
            {"n_labels": n, "lengths": [length for _, length in group]}
            for n, group in by_label_count
        ]
    )
    keyed_rules = rules.select(F.concat("host", "path").alias("key"), "host", "verdict")
    return keyed_rules, F.from_json(
        F.lit(shapes_json), "array<struct<n_labels: int, lengths: array<int>>>"
    )


def _keys(shapes: Column, host_filter: BloomFilter) -> Column:
    """Build lookup keys from the row's ``host`` and ``path`` for the host suffixes that pass the Bloom filter."""

    def host_suffix(shape: Column) -> Column:
        return F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["n_labels"]
        )

    def build_shape_keys(shape: Column) -> Column:
        return F.transform(
            shape["lengths"],
            lambda length: F.concat(host_suffix(shape), F.left("path", length)),
        )

    return F.flatten(
        F.transform(
            F.filter(
                shapes, lambda shape: host_filter.might_contain(host_suffix(shape))
            ),
            build_shape_keys,
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())
