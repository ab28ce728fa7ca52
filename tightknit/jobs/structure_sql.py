"""DuckDB reference queries for the structure jobs that can be expressed in SQL."""

from tightknit.jobs.inputs_sql import GRAPH

# ``labels`` maps each ``id`` to the minimum id in its connected component. ``links`` must hold both edge directions.
_COMPONENT_LABELS = """labels(id, label) USING KEY (id) AS (
  SELECT DISTINCT id, id FROM links
  UNION ALL
  SELECT nbr, min(changed.label)
  FROM labels changed JOIN links USING (id) JOIN recurring.labels known ON known.id = nbr
  WHERE changed.label < known.label GROUP BY nbr)"""

CONNECTED_COMPONENTS = f"""WITH RECURSIVE {GRAPH}, links AS (SELECT * FROM arcs), {_COMPONENT_LABELS}
SELECT id, label AS component_id, count(*) OVER (PARTITION BY label) AS n_nodes FROM labels"""

STRUCTURAL_CLUSTERS = f"""WITH RECURSIVE {GRAPH},
strong AS (
  SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr FROM supported
  WHERE 4 * (support + 2) * (support + 2) >= (src_degree + 1) * (dst_degree + 1)),
cores AS (SELECT id FROM strong GROUP BY id HAVING count(*) >= 3),
links AS (
  SELECT id, nbr FROM strong WHERE id IN (FROM cores) AND nbr IN (FROM cores) UNION ALL SELECT id, id FROM cores),
{_COMPONENT_LABELS},
offers AS (SELECT nbr AS id, min(label) AS offer FROM strong JOIN labels USING (id) GROUP BY nbr)
SELECT id, label IS NOT NULL AS is_core, coalesce(label, offer) AS cluster_id
FROM degrees LEFT JOIN labels USING (id) LEFT JOIN offers USING (id)"""

EGO_COMPONENTS = f"""WITH RECURSIVE {GRAPH},
links AS (SELECT unnest([[apex, src], [apex, dst]]) AS id, unnest([[apex, dst], [apex, src]]) AS nbr FROM sides),
{_COMPONENT_LABELS},
circles AS (
  SELECT arcs.id, count(*) AS size FROM arcs LEFT JOIN labels ON labels.id = [arcs.id, nbr]
  GROUP BY arcs.id, coalesce(label[2], nbr))
SELECT id, sum(size)::BIGINT AS degree, count(*) AS n_components, max(size) AS largest FROM circles GROUP BY id"""

CLIQUE_COMMUNITIES = f"""WITH RECURSIVE {GRAPH},
faces AS (SELECT [a, b, c, d] AS clique, unnest([[a, b, c], [a, b, d], [a, c, d], [b, c, d]]) AS face FROM k4),
links AS (SELECT DISTINCT x.clique AS id, y.clique AS nbr FROM faces x JOIN faces y USING (face)),
{_COMPONENT_LABELS}
SELECT DISTINCT array_to_string(label, ',') AS community, unnest(labels.id) AS id FROM labels"""

TRIANGLE_RANK = f"""WITH RECURSIVE {GRAPH},
weighted AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr, support FROM supported WHERE support > 0),
moves AS (
  SELECT id, nbr, support / sum(support) OVER (PARTITION BY id) AS chance, count(DISTINCT id) OVER () AS n
  FROM weighted),
walk AS (
  SELECT DISTINCT 0 AS step, id, 1 / n AS score FROM moves
  UNION ALL
  SELECT step + 1, nbr, 0.15::DOUBLE / n + 0.85 * sum(score * chance)
  FROM walk JOIN moves USING (id) WHERE step < 20 GROUP BY step, nbr, n)
SELECT id, score FROM walk WHERE step = 20"""
