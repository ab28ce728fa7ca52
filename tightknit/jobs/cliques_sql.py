"""DuckDB reference queries for the clique jobs."""

from tightknit.jobs.edges_sql import PARSED_LINES
from tightknit.jobs.inputs_sql import (
    CLIQUES,
    COPURCHASES,
    DATED_CONTACTS,
    GRAPH,
    EDGE_STATES,
    VALUED_TRIANGLES,
)

_COUNTS = """SELECT 3 AS k, count(*) AS n_cliques FROM k3
UNION ALL SELECT 4, count(*) FROM k4
UNION ALL SELECT 5, count(*) FROM k5"""

# ``valued_cliques``: each triangle and 4-clique with the values of all its edges.
_VALUED_CLIQUES = f"""{VALUED_TRIANGLES},
valued_cliques AS (
  SELECT 3 AS k, [ab, ac, bc] AS edge_values FROM valued
  UNION ALL
  SELECT 4, [x.ab, x.ac, x.bc, y.ac, y.bc, z.value]
  FROM valued x JOIN valued y USING (a, b) JOIN edges z ON z.src = x.c AND z.dst = y.c)"""

# ``all_cliques``: every clique of two or more nodes, with the common neighbours that could extend it.
_ALL_CLIQUES = f"""RECURSIVE {GRAPH},
shared AS (
  SELECT src, dst, coalesce(list(apex) FILTER (apex IS NOT NULL), []) AS nbrs
  FROM edges LEFT JOIN sides USING (src, dst) GROUP BY 1, 2),
all_cliques AS (
  SELECT [src, dst] AS members, nbrs AS joiners FROM shared
  UNION ALL
  SELECT list_append(members, joiner), list_intersect(joiners, nbrs)
  FROM (SELECT *, unnest(joiners) AS joiner FROM all_cliques) JOIN shared ON src = members[-1] AND dst = joiner)"""

_MEMBERS = "SELECT array_to_string(members, ',') AS member_ids, len(members)::INT AS n_members FROM all_cliques"

CLIQUE_COUNT = f"WITH {GRAPH} {_COUNTS}"

TRIANGLE_COUNT = f"WITH {GRAPH} SELECT count(*) AS n_cliques FROM k3"

FOUR_CLIQUE_COUNT = f"WITH {GRAPH} SELECT count(*) AS n_cliques FROM k4"

FIVE_CLIQUE_COUNT = f"WITH {GRAPH} SELECT count(*) AS n_cliques FROM k5"

COPURCHASE_CLIQUE_COUNT = f"WITH {COPURCHASES}, {CLIQUES} {_COUNTS}"

CLIQUE_COUNT_FROM_FILES = f"""WITH {PARSED_LINES},
edges AS (
  SELECT DISTINCT {{'g': graph_name, 'id': least(src, dst)}} AS src,
                  {{'g': graph_name, 'id': greatest(src, dst)}} AS dst
  FROM parsed WHERE parsed.src <> parsed.dst),
{CLIQUES},
found AS (SELECT a.g AS g, 3 AS size FROM k3 UNION ALL SELECT a.g, 4 FROM k4 UNION ALL SELECT a.g, 5 FROM k5),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges)
SELECT graph_name, k,
       (SELECT count(*) FROM nodes WHERE node.g = graph_name) AS n_nodes,
       (SELECT count(*) FROM edges WHERE src.g = graph_name) AS n_edges,
       (SELECT count(*) FROM found WHERE g = graph_name AND size = k) AS n_cliques
FROM (SELECT DISTINCT graph_name, unnest([3, 4, 5]) AS k FROM edge_lines)"""

CLIQUE_COUNT_UPDATE = f"""WITH {EDGE_STATES},
edges AS (SELECT src, dst, {{'was': was_edge, 'stays': is_edge}} AS value FROM states),
{_VALUED_CLIQUES},
fates AS (
  SELECT k, list_bool_and([v.was FOR v IN edge_values]) AS was, list_bool_and([v.stays FOR v IN edge_values]) AS stays
  FROM valued_cliques
  UNION ALL SELECT unnest([3, 4]), false, false)
SELECT k, count(*) FILTER (was) AS n_before, count(*) FILTER (was AND NOT stays) AS n_lost,
       count(*) FILTER (stays AND NOT was) AS n_gained, count(*) FILTER (stays) AS n_after
FROM fates GROUP BY k"""

CLIQUES_PER_ANCHOR = f"""WITH {GRAPH},
anchors AS (
  SELECT first(id ORDER BY degree, id) AS anchor_id
  FROM (SELECT *, unnest([a, b, c, d]) AS id FROM k4) JOIN degrees USING (id) GROUP BY a, b, c, d)
SELECT anchor_id, count(*) AS n_cliques FROM anchors GROUP BY anchor_id"""

NODE_CLIQUE_COUNTS = f"""WITH {GRAPH},
credits AS (
  SELECT unnest([a, b, c]) AS id, 3 AS k FROM k3
  UNION ALL SELECT unnest([a, b, c, d]), 4 FROM k4
  UNION ALL SELECT unnest([a, b, c, d, e]), 5 FROM k5)
SELECT id, count(*) FILTER (k = 3) AS n_cliques_3, count(*) FILTER (k = 4) AS n_cliques_4,
       count(*) FILTER (k = 5) AS n_cliques_5
FROM degrees LEFT JOIN credits USING (id) GROUP BY id"""

TOP_CLIQUE_NODES = f"""WITH {GRAPH},
counts AS (SELECT id, count(*) AS n_cliques FROM (SELECT unnest([a, b, c, d]) AS id FROM k4) GROUP BY id)
SELECT district, row_number() OVER (PARTITION BY district ORDER BY n_cliques DESC, id)::INT AS place, id, n_cliques
FROM counts JOIN graph_nodes ON node_id = id WHERE district IS NOT NULL QUALIFY place <= 10"""

CLIQUE_LISTING = (
    f"WITH {GRAPH} SELECT a AS id_1, b AS id_2, c AS id_3, d AS id_4 FROM k4"
)

CLIQUE_SIZE_SPECTRUM = f"""WITH {_ALL_CLIQUES}
SELECT len(members)::INT AS k, count(*) AS n_cliques FROM all_cliques WHERE len(members) >= 3 GROUP BY 1"""

MAXIMAL_CLIQUES = (
    f"WITH {_ALL_CLIQUES} {_MEMBERS} WHERE len(members) >= 3 AND len(joiners) = 0"
)

MAXIMUM_CLIQUES = (
    f"WITH {_ALL_CLIQUES} {_MEMBERS} QUALIFY n_members = max(n_members) OVER ()"
)

CLIQUE_GROWTH = f"""WITH {DATED_CONTACTS}, {_VALUED_CLIQUES},
formed AS (
  SELECT 2 AS k, value, 1 AS n FROM edges
  UNION ALL SELECT k, list_max(edge_values), 1 FROM valued_cliques
  UNION ALL SELECT unnest([3, 4]), value, 0 FROM edges),
monthly AS (
  SELECT date_trunc('month', make_timestamp(value))::DATE AS month_start, k, sum(n)::BIGINT AS n_new
  FROM formed GROUP BY 1, 2)
SELECT *, (sum(n_new) OVER (PARTITION BY k ORDER BY month_start))::BIGINT AS n_total FROM monthly"""
