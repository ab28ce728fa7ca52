"""Common table expressions (CTEs) shared by the jobs' DuckDB reference queries."""

# ``edges``: the simple graph of the contact log. ``DATED_CONTACTS`` adds each edge's earliest timestamp.
CONTACTS = """edges AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edge_log WHERE src <> dst)"""

DATED_CONTACTS = """edges AS (
  SELECT least(src, dst) AS src, greatest(src, dst) AS dst, min(epoch_us(seen_at)) AS value
  FROM edge_log WHERE src <> dst AND seen_at IS NOT NULL GROUP BY 1, 2)"""

# ``edges``: pairs of co-purchased parts, with the order count as the value.
COPURCHASES = """edges AS (
  SELECT x.l_partkey AS src, y.l_partkey AS dst, count(DISTINCT l_orderkey) AS value
  FROM lineitem x JOIN lineitem y USING (l_orderkey) WHERE x.l_partkey < y.l_partkey GROUP BY 1, 2)"""

# ``states``: every node pair in the log or change feed, and whether it is an edge before and after applying the feed.
EDGE_STATES = """logged AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst, true AS logged FROM edge_log WHERE src <> dst),
winners AS (
  SELECT least(src, dst) AS src, greatest(src, dst) AS dst, change_id, op FROM edge_changes
  WHERE op IN ('add', 'remove') AND changed_at IS NOT NULL AND src <> dst
  QUALIFY row_number() OVER (
    PARTITION BY least(src, dst), greatest(src, dst) ORDER BY changed_at DESC, change_id DESC) = 1),
states AS (
  SELECT src, dst, change_id, coalesce(logged.logged, false) AS was_edge, coalesce(op = 'add', true) AS is_edge
  FROM logged FULL JOIN winners USING (src, dst))"""

# The remaining CTEs depend on ``edges``.
DEGREES = """arcs AS (SELECT src AS id, dst AS nbr FROM edges UNION ALL SELECT dst, src FROM edges),
degrees AS (SELECT id, count(*) AS degree FROM arcs GROUP BY id)"""

ORIENTED = """oriented AS (
  SELECT x.id AS lo_id, x.degree AS lo_degree, y.id AS hi_id, y.degree AS hi_degree
  FROM arcs JOIN degrees x ON x.id = arcs.id JOIN degrees y ON y.id = arcs.nbr
  WHERE x.degree < y.degree OR (x.degree = y.degree AND x.id < y.id))"""

# Cliques are enumerated in id order, independently of node degrees.
CLIQUES = """k3 AS (
  SELECT x.src AS a, x.dst AS b, y.dst AS c
  FROM edges x JOIN edges y ON y.src = x.dst JOIN edges z ON z.src = x.src AND z.dst = y.dst),
k4 AS (
  SELECT x.a, x.b, x.c, y.c AS d
  FROM k3 x JOIN k3 y USING (a, b) JOIN edges z ON z.src = x.c AND z.dst = y.c),
k5 AS (
  SELECT x.a, x.b, x.c, x.d, y.d AS e
  FROM k4 x JOIN k4 y USING (a, b, c) JOIN edges z ON z.src = x.d AND z.dst = y.d)"""

VALUED_TRIANGLES = """valued AS (
  SELECT x.src AS a, x.dst AS b, y.dst AS c, x.value AS ab, z.value AS ac, y.value AS bc
  FROM edges x JOIN edges y ON y.src = x.dst JOIN edges z ON z.src = x.src AND z.dst = y.dst)"""

CLUSTERING = """corners AS (SELECT id, count(*) AS n FROM (SELECT unnest([a, b, c]) AS id FROM k3) GROUP BY id),
clustered AS (
  SELECT id, degree, coalesce(n, 0) AS n_triangles,
         CASE WHEN degree > 1 THEN 2 * coalesce(n, 0) / (degree * (degree - 1)) ELSE 0 END AS clustering
  FROM degrees LEFT JOIN corners USING (id))"""

SUPPORT = """sides AS (
  SELECT a AS src, b AS dst, c AS apex FROM k3 UNION ALL SELECT a, c, b FROM k3 UNION ALL SELECT b, c, a FROM k3),
supported AS (
  SELECT src, dst, count(apex) AS support, x.degree AS src_degree, y.degree AS dst_degree
  FROM edges LEFT JOIN sides USING (src, dst) JOIN degrees x ON x.id = src JOIN degrees y ON y.id = dst
  GROUP BY ALL)"""

# All CTEs for the contact graph. DuckDB evaluates only those that a query references.
GRAPH = ",\n".join([CONTACTS, DEGREES, ORIENTED, CLIQUES, CLUSTERING, SUPPORT])
