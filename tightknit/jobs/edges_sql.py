"""DuckDB reference queries for the edge table jobs."""

from tightknit.jobs.inputs_sql import CONTACTS, EDGE_STATES

PARSED_LINES = r"""split AS (
  SELECT graph_name, file_name, line_no, regexp_extract_all(regexp_replace(line, '\r$', ''), '[^ \t]+') AS fields
  FROM edge_lines),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS x,
            CASE WHEN regexp_full_match(fields[2], '-?[0-9]+') THEN try_cast(fields[2] AS BIGINT) END AS y
  FROM split),
parsed AS (
  SELECT graph_name, file_name, line_no,
         CASE WHEN len(fields) = 0 THEN 'blank' WHEN starts_with(fields[1], '#') THEN 'comment'
              WHEN x IS NOT NULL AND y IS NOT NULL THEN 'edge' ELSE 'malformed' END AS status,
         CASE WHEN y IS NOT NULL THEN x END AS src, CASE WHEN x IS NOT NULL THEN y END AS dst
  FROM typed)"""

SIMPLIFY_EDGES = f"WITH {CONTACTS} SELECT * FROM edges"

EDGES_FROM_GROUPS = """SELECT x.node_id AS src, y.node_id AS dst, count(DISTINCT group_id) AS n_groups
FROM memberships x JOIN memberships y USING (group_id) WHERE x.node_id < y.node_id GROUP BY 1, 2"""

EDGE_QUALITY_REPORT = """WITH log AS (
  SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
         row_number() OVER (PARTITION BY src <> dst, least(src, dst), greatest(src, dst) ORDER BY loaded_at) AS nth
  FROM edge_log)
SELECT load_date, count(*) AS n_rows, count(*) FILTER (src IS NULL OR dst IS NULL) AS n_null_end,
       count(*) FILTER (src = dst) AS n_loops, count(*) FILTER (src <> dst AND nth = 1) AS n_new_edges,
       count(*) FILTER (src <> dst AND nth > 1) AS n_repeats, count(*) FILTER (seen_at IS NULL) AS n_undated,
       count(*) FILTER (epoch_us(loaded_at) - epoch_us(seen_at) > 48 * 3600000000) AS n_late
FROM log GROUP BY load_date"""

EDGE_LIST_INGEST = f"WITH {PARSED_LINES} SELECT * FROM parsed"

EDGE_LIST_ROUNDTRIP = f"WITH {CONTACTS} SELECT unnest(['parquet', 'csv', 'text']) AS file_format, src, dst FROM edges"

EDGE_LOG_UPSERT = """SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS n_rows,
       make_timestamp(epoch_us(min(seen_at))) AS first_seen, make_timestamp(epoch_us(max(seen_at))) AS last_seen
FROM edge_log WHERE src <> dst GROUP BY 1, 2"""

EDGE_CHANGES_MERGE = (
    f"WITH {EDGE_STATES} SELECT src, dst, change_id FROM states WHERE is_edge"
)
