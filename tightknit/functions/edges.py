"""Column expressions for undirected edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_endpoints(src_col: str = "src", dst_col: str = "dst") -> list[Column]:
    """Return the endpoints in canonical order: the lower id as ``src`` and the higher as ``dst``."""
    return [
        F.least(src_col, dst_col).alias("src"),
        F.greatest(src_col, dst_col).alias("dst"),
    ]


def explode_both_directions(**pairs: tuple[str, str]) -> Column:
    """Explode each edge into two rows. Each keyword maps an output column to its source column in each row."""
    structs = [
        F.struct(
            *[
                F.col(source_cols[direction]).alias(name)
                for name, source_cols in pairs.items()
            ]
        )
        for direction in (0, 1)
    ]
    return F.inline(F.array(*structs))


def arcs() -> Column:
    """Explode the edge ``(src, dst)`` into one ``(id, nbr)`` row per direction."""
    return explode_both_directions(id=("src", "dst"), nbr=("dst", "src"))


def edge_rejection_reason() -> Column:
    """Return the rejection reason for the edge ``(src, dst)``, or null if it is valid."""
    src, dst = F.col("src"), F.col("dst")
    return F.when(src.isNull() | dst.isNull(), "null_end").when(src == dst, "loop")


def change_rejection_reason() -> Column:
    """Return the rejection reason for a change feed row, or null if it is valid."""
    return (
        F.when(F.col("op").isNull() | ~F.col("op").isin("add", "remove"), "unknown_op")
        .when(F.col("changed_at").isNull(), "null_time")
        .otherwise(edge_rejection_reason())
    )
