"""Helpers for comparing results regardless of row order."""

import math
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from tightknit.sources.tables import SCHEMAS, table_path


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps as naive UTC datetimes."""
    return [
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in df.toArrow().to_pylist()
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating float differences caused by summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} rows for {len(expected)}: {mismatches[:3]}"


def assert_valid_coloring(colors, nbrs):
    assert colors.keys() == nbrs.keys()
    for node, color in colors.items():
        assert color not in {colors[nbr] for nbr in nbrs[node]}
        assert (
            0
            <= color
            <= sum(
                (len(nbrs[nbr]), nbr) > (len(nbrs[node]), node) for nbr in nbrs[node]
            )
        )


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(row):
    return [(value is None, 0 if value is None else value) for value in row]


def _values_match(a, b):
    return a == b or (
        isinstance(a, float)
        and b is not None
        and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    )
