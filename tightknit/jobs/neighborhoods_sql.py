"""DuckDB reference queries for the neighbourhood jobs."""

from tightknit.jobs.inputs_sql import CLIQUES, COPURCHASES, GRAPH

_PAIRS = f"""{GRAPH},
pairs AS (
  SELECT x.lo_id AS anchor_id, x.lo_degree AS anchor_degree,
         x.hi_id AS lo_id, x.hi_degree AS lo_degree, y.hi_id, y.hi_degree
  FROM oriented x JOIN oriented y USING (lo_id)
  WHERE x.hi_degree < y.hi_degree OR (x.hi_degree = y.hi_degree AND x.hi_id < y.hi_id)),
closed AS (SELECT anchor_id, lo_id, hi_id FROM pairs SEMI JOIN oriented USING (lo_id, hi_id))"""

NODE_DEGREES = f"WITH {GRAPH} SELECT * FROM degrees"

DEGREE_ORDER_RANK = f"WITH {GRAPH} SELECT *, row_number() OVER (ORDER BY degree, id) - 1 AS new_id FROM degrees"

ORIENT_EDGES = f"WITH {GRAPH} SELECT * FROM oriented"

HIGHER_NEIGHBORS = f"""WITH {GRAPH}
SELECT lo_id AS anchor_id, lo_degree AS anchor_degree, string_agg(hi_id, ',' ORDER BY hi_id) AS nbr_ids
FROM oriented GROUP BY 1, 2"""

PRUNE_ANCHORS = f"""WITH {GRAPH}
SELECT lo_id AS anchor_id, count(*) AS n_nbrs FROM oriented GROUP BY 1 HAVING n_nbrs >= 3"""

PAIR_WORKLOAD = f"""WITH {GRAPH},
lengths AS (
  SELECT 'none' AS ordering, degree AS d FROM degrees
  UNION ALL SELECT 'id', count(*) FROM edges GROUP BY src
  UNION ALL SELECT 'degree', count(*) FROM oriented GROUP BY lo_id
  UNION ALL SELECT unnest(['none', 'id', 'degree']), 0)
SELECT ordering, sum(d * (d - 1) // 2)::BIGINT AS n_pairs, max(d) AS longest_list FROM lengths GROUP BY ordering"""

CANDIDATE_PAIRS = f"WITH {_PAIRS} SELECT * FROM pairs"

CLOSE_PAIRS = f"WITH {_PAIRS} SELECT * FROM closed"

OPEN_PAIRS = f"""WITH {_PAIRS}
SELECT lo_id, hi_id, count(*) AS n_anchors FROM pairs ANTI JOIN oriented USING (lo_id, hi_id) GROUP BY 1, 2"""

EDGE_ANCHORS = f"""WITH {_PAIRS}
SELECT lo_id, hi_id, string_agg(anchor_id, ',' ORDER BY anchor_id) AS anchor_ids FROM closed GROUP BY 1, 2"""

NEIGHBORHOOD_SUBGRAPHS = f"""WITH {_PAIRS}
SELECT anchor_id, count(*) AS n_edges, string_agg(concat(lo_id, '-', hi_id), ',' ORDER BY lo_id, hi_id) AS edge_ids
FROM closed GROUP BY anchor_id"""

COPURCHASE_TRIANGLES = (
    f"WITH {COPURCHASES}, {CLIQUES} SELECT count(*) AS n_triangles FROM k3"
)
