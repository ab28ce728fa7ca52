"""The node schema, ``struct<id, degree>``, and expressions for ordering and validating nodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NODE = "struct<id: bigint, degree: bigint>"


def node(id_col: str, degree_col: str) -> Column:
    """Build a node struct from an id column and a degree column."""
    return F.struct(F.col(id_col).alias("id"), F.col(degree_col).alias("degree"))


def flatten_nodes(*node_cols: str) -> list[Column]:
    """Flatten each node column ``x`` into ``x_id`` and ``x_degree``; a null node yields two nulls."""
    return [
        F.col(f"{name}.{field}").alias(f"{name}_{field}")
        for name in node_cols
        for field in ("id", "degree")
    ]


def distinct_nodes(a: Column, b: Column) -> Column:
    """Return whether two nodes have different ids, ignoring degrees; null if either id is null."""
    return a["id"] != b["id"]


def degree_order(a: Column, b: Column) -> Column:
    """Return whether ``a`` sorts before ``b`` by ascending degree, breaking ties by ascending id.

    This differs from ``a < b``, which compares ids first because ``id`` is the first struct field.
    """
    return (a["degree"] < b["degree"]) | (
        (a["degree"] == b["degree"]) & (a["id"] < b["id"])
    )


def pairing_rejection_reason(nodes: Column) -> Column:
    """Return the reason a node list is invalid for pair generation, or null if it is valid.

    A null degree is rejected only if the list contains another distinct id to compare against.
    """
    ids = nodes["id"]
    return (
        F.when(nodes.isNull(), "null_list")
        .when(F.exists(nodes, lambda entry: entry.isNull()), "null_entry")
        .when(F.exists(ids, lambda node_id: node_id.isNull()), "null_id")
        .when(
            F.exists(nodes["degree"], lambda degree: degree.isNull())
            & (F.array_min(ids) != F.array_max(ids)),
            "null_degree",
        )
    )


def scatter_rejection_reason(nodes: Column) -> Column:
    """Return the reason an edge cannot be scattered to a node list, or null if the list is valid."""
    return F.when(nodes.isNull(), "null_list")


def raise_if_invalid(nodes: Column, reason: Column) -> Column:
    """Return ``nodes`` if ``reason`` is null; otherwise raise an error with that reason at execution time."""
    return F.when(reason.isNull(), nodes).otherwise(
        F.raise_error(F.concat(F.lit("invalid node list: "), reason))
    )
