"""SQL UDFs for pair generation and edge replication, which Catalyst inlines into the calling query."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tightknit.functions.nodes import NODE

_FUNCTION_DEFINITIONS = (
    f"distinct_nodes(a {NODE}, b {NODE}) RETURN a.id <> b.id",
    f"degree_order(a {NODE}, b {NODE}) RETURN a.degree < b.degree OR (a.degree = b.degree AND a.id < b.id)",
    f"is_ordered_pair(a {NODE}, b {NODE}) RETURN distinct_nodes(a, b) AND degree_order(a, b)",
    f"""pairable(nodes array<{NODE}>) RETURN CASE
          WHEN nodes IS NULL THEN raise_error('invalid node list: null_list')
          WHEN exists(nodes, n -> n IS NULL) THEN raise_error('invalid node list: null_entry')
          WHEN exists(nodes, n -> n.id IS NULL) THEN raise_error('invalid node list: null_id')
          WHEN exists(nodes, n -> n.degree IS NULL) AND array_min(nodes.id) <> array_max(nodes.id)
            THEN raise_error('invalid node list: null_degree')
          ELSE nodes END""",
    f"""ordered_pairs(nodes array<{NODE}>) RETURN flatten(transform(
          pairable(nodes),
          lo -> transform(
            filter(nodes, hi -> lo.id <> hi.id AND (lo.degree, lo.id) < (hi.degree, hi.id)),
            hi -> named_struct('lo', lo, 'hi', hi))))""",
    f"""stripes(nodes array<{NODE}>, width int) RETURN flatten(transform(
          array(sort_array(pairable(nodes))),
          sorted -> transform(sequence(1, greatest(size(sorted), 1), width), start -> slice(sorted, start, width))))""",
    f"""scatter_edge(anchors array<{NODE}>, lo {NODE}, hi {NODE}) RETURN transform(
          coalesce(anchors, raise_error('invalid node list: null_list')),
          anchor -> named_struct('anchor', anchor, 'lo', lo, 'hi', hi))""",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register the following temporary SQL functions in the session.

    - ``distinct_nodes(a, b)``, ``degree_order(a, b)`` and their conjunction ``is_ordered_pair(a, b)``;
    - ``pairable(nodes)``: returns the array unchanged, or raises an error if it is invalid for pairing;
    - ``ordered_pairs(nodes)``: returns an array of ``(lo, hi)``;
    - ``stripes(nodes, width)``: sorts the array and splits it into chunks of at most ``width`` nodes;
    - ``scatter_edge(anchors, lo, hi)``: returns an array of ``(anchor, lo, hi)``.

    Spark does not allow SQL UDFs inside a generator, so call the last four in a subquery and ``inline`` or
    ``explode`` the result. ``ordered_pairs`` materializes all pairs of an array in one row. For large arrays, stream
    the pairs instead: explode the ``stripes``, repartition, and pair each chunk with the full array, filtering on
    ``is_ordered_pair``.
    """
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
