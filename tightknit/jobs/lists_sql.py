"""DuckDB reference queries for the list jobs."""

LIST_PAIRS = """entries AS (
  SELECT list_id, anchor.id AS anchor_id, anchor.degree AS anchor_degree, entry.id AS id, entry.degree AS degree
  FROM (SELECT list_id, anchor, unnest(nbrs) AS entry FROM neighbor_lists)),
invalid AS (
  SELECT list_id FROM neighbor_lists WHERE nbrs IS NULL
  UNION ALL
  SELECT list_id FROM entries GROUP BY list_id
  HAVING count(id) < count(*) OR (count(degree) < count(*) AND count(DISTINCT id) > 1)),
usable AS (SELECT * FROM entries ANTI JOIN invalid USING (list_id)),
pairs AS (
  SELECT list_id, lo.anchor_id, lo.anchor_degree,
         lo.id AS lo_id, lo.degree AS lo_degree, hi.id AS hi_id, hi.degree AS hi_degree
  FROM usable lo JOIN usable hi USING (list_id)
  WHERE lo.id <> hi.id AND (lo.degree < hi.degree OR (lo.degree = hi.degree AND lo.id < hi.id)))"""

_FLAT_PAIR = (
    "lo.id AS lo_id, lo.degree AS lo_degree, hi.id AS hi_id, hi.degree AS hi_degree"
)

SCATTERED = f"""scattered AS (
  SELECT record_id, entry.id AS anchor_id, entry.degree AS anchor_degree, {_FLAT_PAIR}
  FROM (SELECT record_id, lo, hi, unnest(anchors) AS entry FROM pair_anchors))"""

NEIGHBOR_PAIRS = f"WITH {LIST_PAIRS} SELECT * FROM pairs"

SCATTER_EDGES = f"WITH {SCATTERED} SELECT * FROM scattered"

TRIANGLES_FROM_LISTS = f"""WITH {LIST_PAIRS}
SELECT DISTINCT p.anchor_id, lo_id, hi_id
FROM pairs p JOIN usable listed ON listed.anchor_id = lo_id AND listed.id = hi_id
WHERE p.anchor_id <> lo_id AND p.anchor_id <> hi_id"""

CLIQUES_FROM_ANCHORS = f"""WITH {SCATTERED},
k2 AS (
  SELECT DISTINCT anchor_id, least(lo_id, hi_id) AS a, greatest(lo_id, hi_id) AS b FROM scattered
  WHERE lo_id <> hi_id AND anchor_id <> lo_id AND anchor_id <> hi_id),
k3 AS (
  SELECT x.anchor_id, x.a, x.b, y.b AS c
  FROM k2 x JOIN k2 y USING (anchor_id, a) JOIN k2 z ON z.anchor_id = x.anchor_id AND z.a = x.b AND z.b = y.b),
k4 AS (
  SELECT x.anchor_id
  FROM k3 x JOIN k3 y USING (anchor_id, a, b) JOIN k2 z ON z.anchor_id = x.anchor_id AND z.a = x.c AND z.b = y.c),
found AS (SELECT anchor_id, 3 AS k FROM k2 UNION ALL SELECT anchor_id, 4 FROM k3 UNION ALL SELECT anchor_id, 5 FROM k4)
SELECT anchor_id, count(*) FILTER (k = 3) AS n_cliques_3, count(*) FILTER (k = 4) AS n_cliques_4,
       count(*) FILTER (k = 5) AS n_cliques_5
FROM found GROUP BY anchor_id"""

NEIGHBOR_LIST_AUDIT = f"""WITH {LIST_PAIRS}
SELECT list_id, true AS is_valid, count(id) AS n_entries, count(id) - count(DISTINCT id) AS n_repeated,
       count(*) FILTER (id = anchor_id) AS n_self,
       count(*) FILTER (id <> anchor_id AND (degree < anchor_degree OR (degree = anchor_degree AND id < anchor_id)))
         AS n_lower
FROM neighbor_lists ANTI JOIN invalid USING (list_id) LEFT JOIN usable USING (list_id)
GROUP BY list_id
UNION ALL
SELECT list_id, false, NULL, NULL, NULL, NULL FROM invalid"""

PAIR_ORDER_AUDIT = """SELECT record_id, lo.id <> hi.id AS distinct_nodes,
       CASE WHEN lo.id IS NOT NULL AND hi.id IS NOT NULL AND lo.degree IS NOT NULL AND hi.degree IS NOT NULL
            THEN (lo.degree, lo.id) < (hi.degree, hi.id) END AS degree_order
FROM pair_anchors"""

DEGREE_CONFLICTS = """WITH mentions AS (
  SELECT anchor AS node FROM neighbor_lists UNION ALL SELECT unnest(nbrs) FROM neighbor_lists)
SELECT node.id AS id, count(*) AS n_mentions, count(DISTINCT node.degree) AS n_degrees,
       min(node.degree) AS min_degree, max(node.degree) AS max_degree
FROM mentions WHERE node.id IS NOT NULL AND node.degree IS NOT NULL
GROUP BY 1 HAVING n_degrees > 1"""

PAIRS_OF_DISTINCT_NODES = (
    f"SELECT record_id, {_FLAT_PAIR} FROM pair_anchors WHERE lo.id <> hi.id"
)

PAIRS_IN_DEGREE_ORDER = f"""SELECT record_id, {_FLAT_PAIR} FROM pair_anchors
WHERE lo.id IS NOT NULL AND hi.id IS NOT NULL
  AND (lo.degree < hi.degree OR (lo.degree = hi.degree AND lo.id < hi.id))"""
