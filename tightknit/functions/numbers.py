"""Numeric column expressions shared by the counting operators."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_DECIMAL = "decimal(38, 0)"


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def totals(column_names: Iterable[str]) -> list[Column]:
    """Return a ``total`` aggregate for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in column_names]


def n_pairs(count: str) -> Column:
    """Return the number of unordered pairs among ``count`` items, as a bigint.

    The even factor is halved first, so the product overflows only if the result does.
    """
    return F.expr(
        f"if({count} % 2 = 0, ({count} div 2) * ({count} - 1), {count} * (({count} - 1) div 2))"
    )


def decimal_binomial(count: str, k: Literal[2, 3]) -> Column:
    """Return the binomial coefficient ``C(count, k)`` for ``k`` of 2 or 3, as an exact ``WIDE_DECIMAL``.

    The factors are divided before they are multiplied, because decimal division would lose six digits of precision.
    """
    factors = [f"({count} - {offset})" for offset in range(k)]
    # Exactly one of any n consecutive integers is divisible by n.
    for n in range(2, k + 1):
        factors[:n] = [
            f"({factor} div if({factor} % {n} = 0, {n}, 1))" for factor in factors[:n]
        ]
    return F.expr(" * ".join(f"CAST({factor} AS {WIDE_DECIMAL})" for factor in factors))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clustering(
    triangles_col: str = "n_triangles", degree_col: str = "degree"
) -> Column:
    """Return a node's local clustering coefficient, or 0 if its degree is less than 2."""
    return share(
        F.col(triangles_col) * 2.0, F.col(degree_col) * (F.col(degree_col) - 1.0)
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the seed and keys.

    Unlike ``rand``, it is unaffected by row order, partitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)
