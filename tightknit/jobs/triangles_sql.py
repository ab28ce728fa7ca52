"""DuckDB reference queries for the triangle jobs."""

from tightknit.jobs.inputs_sql import (
    COPURCHASES,
    DATED_CONTACTS,
    GRAPH,
    VALUED_TRIANGLES,
)

GRAPH_SUMMARY = f"""WITH {GRAPH}
SELECT count(*) AS n_nodes, (SELECT count(*) FROM edges) AS n_edges, coalesce(max(degree), 0) AS max_degree,
       coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS n_wedges, (SELECT count(*) FROM k3) AS n_triangles,
       coalesce(sum(n_triangles) / nullif(n_wedges, 0), 0) AS transitivity,
       coalesce(avg(clustering), 0) AS mean_clustering
FROM clustered"""

DEGREE_DISTRIBUTION = f"""WITH {GRAPH}
SELECT degree, count(*) AS n_nodes, (sum(count(*)) OVER (ORDER BY degree DESC))::BIGINT AS n_at_least,
       avg(clustering) AS mean_clustering
FROM clustered GROUP BY degree"""

NODE_CLUSTERING = f"WITH {GRAPH} SELECT * FROM clustered"

EDGE_SUPPORT = f"""WITH {GRAPH}
SELECT src, dst, support, coalesce(support / nullif(src_degree + dst_degree - 2 - support, 0), 0) AS overlap
FROM supported"""

EGONET_ANOMALIES = f"""WITH {GRAPH},
egos AS (SELECT id, degree, degree + n_triangles AS n_ego_edges, ln(degree) AS x, ln(n_ego_edges) AS y FROM clustered),
fit AS (
  SELECT CASE WHEN min(degree) < max(degree) THEN regr_slope(y, x) ELSE 0 END AS slope,
         avg(y) - slope * avg(x) AS intercept
  FROM egos)
SELECT id, degree, n_ego_edges, exp(intercept + slope * x) AS expected,
       greatest(n_ego_edges, expected) / least(n_ego_edges, expected) * ln(1 + abs(n_ego_edges - expected)) AS score
FROM egos, fit"""

DISTRICT_TRIANGLE_MIX = f"""WITH {GRAPH},
mix AS (
  SELECT district, count(*) AS n
  FROM (SELECT *, unnest([a, b, c]) AS node_id FROM k3) JOIN graph_nodes USING (node_id) GROUP BY a, b, c, district
  UNION ALL SELECT district, 0 FROM graph_nodes)
SELECT district, count(*) FILTER (n = 1) AS n_one, count(*) FILTER (n = 2) AS n_two, count(*) FILTER (n = 3) AS n_three
FROM mix WHERE district IS NOT NULL GROUP BY district"""

COPURCHASE_TOP_TRIANGLES = f"""WITH {COPURCHASES}, {VALUED_TRIANGLES}
SELECT row_number() OVER (ORDER BY least(ab, ac, bc) DESC, ab + ac + bc DESC, a, b, c)::INT AS place,
       a AS part_a, b AS part_b, c AS part_c, least(ab, ac, bc) AS min_weight, ab + ac + bc AS total_weight
FROM valued QUALIFY place <= 100"""

TRIANGLE_CLOSURE_DELAYS = f"""WITH {DATED_CONTACTS}, {VALUED_TRIANGLES},
delays AS (
  SELECT list_sort([ab, ac, bc]) AS times, ((times[3] - times[2]) // 86400000000)::INT AS delay_days FROM valued)
SELECT delay_days, count(*) AS n_triangles,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM delays GROUP BY delay_days"""

FOUR_NODE_MOTIFS = f"""WITH {GRAPH},
opposite AS (SELECT count(*) AS n FROM arcs x JOIN arcs y USING (id) WHERE x.nbr < y.nbr GROUP BY x.nbr, y.nbr),
subgraphs AS (
  SELECT (SELECT count(*) FROM k4) AS cliques,
         (SELECT coalesce(sum(support * (support - 1) // 2), 0) FROM supported) AS diamonds,
         (SELECT coalesce(sum(n * (n - 1) // 2), 0) // 2 FROM opposite) AS cycles,
         (SELECT coalesce(sum(n_triangles * (degree - 2)), 0) FROM clustered) AS tails,
         (SELECT coalesce(sum(degree::HUGEINT * (degree - 1) * (degree - 2) // 6), 0) FROM degrees) AS stars,
         (SELECT coalesce(sum((src_degree - 1) * (dst_degree - 1) - support), 0) FROM supported) AS paths),
induced AS (
  SELECT cliques, diamonds - 6 * cliques AS diamond, cycles - diamond - 3 * cliques AS ring,
         tails - 4 * diamond - 12 * cliques AS tailed, stars - tailed - 2 * diamond - 4 * cliques AS star,
         paths - 2 * tailed - 4 * ring - 6 * diamond - 12 * cliques AS line
  FROM subgraphs)
SELECT unnest(['path', 'star', 'cycle', 'tailed_triangle', 'diamond', 'clique']) AS motif,
       unnest([line, star, ring, tailed, diamond, cliques])::DECIMAL(38, 0) AS n_sets
FROM induced"""

GROUP_BUTTERFLIES = """WITH links AS (
  SELECT DISTINCT group_id, node_id FROM memberships WHERE group_id IS NOT NULL AND node_id IS NOT NULL),
terms AS (
  SELECT x.node_id, 0 AS joined, count(*) AS shared FROM links x JOIN links y USING (group_id)
  WHERE x.node_id <> y.node_id GROUP BY x.node_id, y.node_id
  UNION ALL SELECT node_id, 1, 0 FROM links)
SELECT node_id, sum(joined)::BIGINT AS n_groups, sum(shared * (shared - 1) // 2)::BIGINT AS n_butterflies
FROM terms GROUP BY node_id"""
