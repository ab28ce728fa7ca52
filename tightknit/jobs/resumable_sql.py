"""DuckDB reference query for the stage totals of the resumable clique count."""

from tightknit.jobs.inputs_sql import GRAPH

STAGE_TOTALS = f"""WITH {GRAPH},
lists AS (SELECT lo_id, count(*) AS d FROM oriented GROUP BY lo_id HAVING d >= 3),
closed AS (
  SELECT 1 FROM lists JOIN oriented x USING (lo_id) JOIN oriented y USING (lo_id)
  JOIN edges ON src = x.hi_id AND dst = y.hi_id)
SELECT 'edges' AS stage, count(*) AS total FROM edges
UNION ALL SELECT 'nodes', count(*) FROM degrees
UNION ALL SELECT 'lists', count(*) FROM lists
UNION ALL SELECT 'pairs', coalesce(sum(d * (d - 1) // 2), 0)::BIGINT FROM lists
UNION ALL SELECT 'closed', count(*) FROM closed
UNION ALL SELECT 'cliques', count(*) FROM k4"""
