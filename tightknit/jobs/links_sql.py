"""DuckDB reference queries for the common-neighbour jobs."""

from tightknit.jobs.inputs_sql import GRAPH

_CANDIDATE_LINKS = f"""{GRAPH},
proposals AS (
  SELECT pair_id, node_a, node_b, arcs.id IS NOT NULL AS is_edge
  FROM candidate_pairs LEFT JOIN arcs ON arcs.id = node_a AND arcs.nbr = node_b WHERE node_a <> node_b),
common AS (
  SELECT pair_id, x.nbr AS id
  FROM proposals JOIN arcs x ON x.id = node_a JOIN arcs y ON y.id = node_b AND y.nbr = x.nbr)"""

_TWO_HOP_PAIRS = f"""{GRAPH},
two_steps AS (
  SELECT x.nbr AS id, y.nbr AS nbr, count(*) AS n_common
  FROM arcs x JOIN arcs y USING (id) WHERE x.nbr <> y.nbr GROUP BY 1, 2)"""

PAIR_LINK_SCORES = f"""WITH {_CANDIDATE_LINKS},
scores AS (
  SELECT pair_id, count(*) AS n, sum(1 / ln(degree)) AS adamic_adar FROM common JOIN degrees USING (id) GROUP BY 1)
SELECT pair_id, is_edge, coalesce(n, 0) AS n_common, coalesce(n / (x.degree + y.degree - n), 0) AS jaccard,
       coalesce(adamic_adar, 0) AS adamic_adar
FROM proposals LEFT JOIN scores USING (pair_id)
LEFT JOIN degrees x ON x.id = node_a LEFT JOIN degrees y ON y.id = node_b"""

CANDIDATE_CLIQUE_GAIN = f"""WITH {_CANDIDATE_LINKS},
among AS (SELECT pair_id FROM common x JOIN common y USING (pair_id) JOIN edges ON src = x.id AND dst = y.id)
SELECT pair_id, (SELECT count(*) FROM common WHERE common.pair_id = proposals.pair_id) AS new_triangles,
       (SELECT count(*) FROM among WHERE among.pair_id = proposals.pair_id) AS new_cliques_4
FROM proposals WHERE NOT is_edge"""

NEIGHBOR_SUGGESTIONS = f"""WITH {_TWO_HOP_PAIRS}
SELECT id, row_number() OVER (PARTITION BY id ORDER BY n_common DESC, nbr)::INT AS place, nbr AS suggested_id, n_common
FROM two_steps ANTI JOIN arcs USING (id, nbr) WHERE n_common >= 2 QUALIFY place <= 5"""

SIMILAR_NEIGHBORHOODS = f"""WITH {_TWO_HOP_PAIRS}
SELECT x.id AS id_a, y.id AS id_b, n_common, n_common / (x.degree + y.degree - n_common) AS jaccard
FROM two_steps JOIN degrees x USING (id) JOIN degrees y ON y.id = nbr
WHERE x.id < y.id AND n_common >= 5 AND jaccard >= 0.5"""

GROUP_COHESION = f"""WITH {GRAPH},
members AS (
  SELECT DISTINCT group_id, node_id AS id FROM memberships WHERE group_id IS NOT NULL AND node_id IS NOT NULL),
counts AS (
  SELECT x.group_id, count(DISTINCT x.id) AS n_members, count(y.id) // 2 AS n_inner,
         count(nbr) - count(y.id) AS n_boundary
  FROM members x LEFT JOIN arcs USING (id) LEFT JOIN members y ON y.group_id = x.group_id AND y.id = nbr
  GROUP BY 1)
SELECT *, 2 * n_inner / (n_members * (n_members - 1)) AS density, density = 1 AS is_clique
FROM counts WHERE n_members >= 2"""

WATCHED_EGO_NETWORKS = f"""WITH {GRAPH},
members AS (
  SELECT node_id AS ego_id, nbr AS id FROM watch_nodes JOIN arcs ON id = node_id
  UNION SELECT node_id, node_id FROM watch_nodes)
SELECT x.ego_id, src, dst
FROM members x JOIN edges ON src = x.id JOIN members y ON y.ego_id = x.ego_id AND y.id = dst"""
