"""Column expressions for arrays of ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expression: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, but does not inline
    generator output. Like any generator, this must be a top-level expression in a ``select``.
    """
    return F.explode(F.array(expression))


def after(ids_col: str, position_col: str) -> Column:
    """Return the array elements after a zero-based position."""
    return F.slice(ids_col, F.col(position_col) + 2, F.size(ids_col))


def lookup_by_id(node_id: Column, ids_col: str, values_col: str) -> Column:
    """Return the element of ``values_col`` at the position of ``node_id`` in ``ids_col``."""
    return F.get(values_col, F.array_position(ids_col, node_id).cast("int") - 1)


def id_bit(node_id: Column) -> Column:
    """Hash an id to a 64-bit mask with a single bit set."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.hash(node_id.cast("bigint")).bitwiseAND(63),
    )


def id_bitmask(ids: Column | str) -> Column:
    """Return the bitwise OR of ``id_bit`` over all ids.

    If a bit is set in one array's mask but not in another's, the first array contains an id missing from the second.
    """
    return F.aggregate(
        ids,
        F.lit(0).cast("bigint"),
        lambda acc, node_id: acc.bitwiseOR(id_bit(node_id)),
    )


def format_sorted_ids(ids: Column | str) -> Column:
    """Format ids as a comma-separated string in ascending numeric order."""
    return F.array_join(F.sort_array(ids).cast("array<string>"), ",")


def id_columns(ids_col: str, count: int) -> list[Column]:
    """Expand an array into the columns ``id_1`` to ``id_<count>``."""
    return [
        F.col(ids_col)[position].alias(f"id_{position + 1}")
        for position in range(count)
    ]
