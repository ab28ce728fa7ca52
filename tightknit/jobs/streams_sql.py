"""DuckDB reference queries for the final results of the streaming jobs."""

from tightknit.jobs.inputs_sql import CLIQUES, EDGE_STATES, VALUED_TRIANGLES
from tightknit.jobs.lists_sql import LIST_PAIRS, SCATTERED

_ARRIVALS = """edges AS (
  SELECT least(src, dst) AS src, greatest(src, dst) AS dst, make_timestamp(epoch_us(min(loaded_at))) AS value
  FROM edge_log WHERE src <> dst GROUP BY 1, 2)"""

PAIR_COUNTS = f"WITH {LIST_PAIRS} SELECT lo_id, hi_id, count(*) AS n_pairs FROM pairs GROUP BY 1, 2"

ANCHOR_DELIVERIES = f"""WITH {SCATTERED}
SELECT anchor_id, count(*) AS n_deliveries, count(DISTINCT (lo_id, hi_id)) AS n_edges FROM scattered
WHERE anchor_id IS NOT NULL AND lo_id IS NOT NULL AND hi_id IS NOT NULL GROUP BY anchor_id"""

DEGREES_WITH_ARRIVALS = f"""WITH {_ARRIVALS}
SELECT id, count(*) AS degree, max(value) AS last_new_at
FROM (SELECT unnest([src, dst]) AS id, value FROM edges) GROUP BY id"""

TRIANGLE_CLOSINGS = f"""WITH {_ARRIVALS}, {VALUED_TRIANGLES}
SELECT a AS id_1, b AS id_2, c AS id_3, greatest(ab, ac, bc) AS closed_at FROM valued"""

WEEKLY_TRIANGLES = """WITH contacts AS (
  SELECT date_trunc('week', make_timestamp(epoch_us(seen_at)))::DATE AS week_start,
         least(src, dst) AS a, greatest(src, dst) AS b,
         epoch_us(loaded_at) - epoch_us(seen_at) > 48 * 3600000000 AS is_late
  FROM edge_log WHERE src <> dst AND seen_at IS NOT NULL),
edges AS (SELECT DISTINCT week_start, a, b FROM contacts WHERE NOT is_late),
found AS (
  SELECT week_start, 'late' AS kind FROM contacts WHERE is_late
  UNION ALL SELECT week_start, 'edge' FROM edges
  UNION ALL
  SELECT x.week_start, 'triangle' FROM edges x JOIN edges y USING (week_start, a)
  JOIN edges z ON z.week_start = x.week_start AND z.a = x.b AND z.b = y.b)
SELECT week_start, count(*) FILTER (kind = 'late') AS n_late, count(*) FILTER (kind = 'edge') AS n_edges,
       count(*) FILTER (kind = 'triangle') AS n_triangles
FROM found GROUP BY week_start"""

TRIANGLES_AFTER_CHANGES = f"""WITH {EDGE_STATES}, edges AS (SELECT src, dst FROM states WHERE is_edge), {CLIQUES}
SELECT id, count(*) AS n_triangles FROM (SELECT unnest([a, b, c]) AS id FROM k3) GROUP BY id"""
