"""DuckDB reference queries for the group detection jobs. They use brute-force search and only suit small tables."""

from tightknit.jobs.inputs_sql import CLIQUES, CONTACTS

# The accounts in a maximal biclique are the intersection of its groups' member sets.
LOCKSTEP_RINGS = """
WITH RECURSIVE links AS (
  SELECT DISTINCT group_id, node_id FROM memberships WHERE group_id IS NOT NULL AND node_id IS NOT NULL),
intersections(members) AS (
  SELECT list_sort(list(node_id)) FROM links GROUP BY group_id HAVING count(*) >= 3
  UNION
  SELECT list_sort(list(node_id))
  FROM (SELECT members, unnest(members) AS node_id FROM intersections) JOIN links USING (node_id)
  GROUP BY members, group_id HAVING count(*) >= 3),
holders AS (
  SELECT members, group_id
  FROM (SELECT members, unnest(members) AS node_id FROM intersections) JOIN links USING (node_id)
  GROUP BY members, group_id HAVING count(*) = len(members))
SELECT array_to_string(members, ',') AS member_ids, array_to_string(list_sort(list(group_id)), ',') AS group_ids,
       len(members) AS n_members, count(*) AS n_groups
FROM holders GROUP BY members HAVING count(*) >= 2
"""

# Each iteration selects the candidate cliques that rank first for all their members, then continues with the
# candidates that do not overlap them.
GREEDY_TEAMS = f"""
WITH RECURSIVE {CONTACTS}, {CLIQUES},
seats AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n FROM (SELECT [a, b, c, d] AS team, unnest(team) AS id FROM k4)),
passes(team, place, is_kept) AS (
  SELECT team, row_number() OVER (ORDER BY sum(n), team), false FROM seats GROUP BY team
  UNION ALL
  SELECT team, place, wins FROM (
    SELECT *, bool_or(wins) OVER (PARTITION BY id) AS is_taken FROM (
      SELECT *, bool_and(is_first) OVER (PARTITION BY place) AS wins FROM (
        SELECT *, place = min(place) OVER (PARTITION BY id) AS is_first
        FROM (SELECT team, place, unnest(team) AS id FROM passes WHERE NOT is_kept))))
  GROUP BY team, place, wins HAVING wins OR NOT bool_or(is_taken))
SELECT team[1] AS id_1, team[2] AS id_2, team[3] AS id_3, team[4] AS id_4 FROM passes WHERE is_kept
"""

# For each contact, take the window ending at its timestamp and extend the cliques containing it one node at a time.
CLIQUE_BURSTS = """
WITH RECURSIVE contacts AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst, epoch_us(seen_at) AS instant
  FROM edge_log WHERE src <> dst AND seen_at IS NOT NULL),
arcs AS (SELECT src AS id, dst AS nbr, instant FROM contacts UNION ALL SELECT dst, src, instant FROM contacts),
grown(ending, members, newest) AS (
  SELECT instant, [src, dst], NULL::BIGINT FROM contacts
  UNION ALL
  SELECT ending, list_append(members, nbr), nbr
  FROM (SELECT *, unnest(members) AS id FROM grown) JOIN arcs USING (id)
  WHERE instant BETWEEN ending - 86400000000 AND ending AND (newest IS NULL OR nbr > newest)
  GROUP BY ending, members, nbr HAVING count(DISTINCT id) = len(members)),
bursts AS (SELECT list_sort(members) AS ids, min(ending) AS ending FROM grown WHERE len(members) >= 3 GROUP BY 1),
parts AS (SELECT list_filter(ids, lambda other: other <> id) AS ids FROM (SELECT ids, unnest(ids) AS id FROM bursts))
SELECT array_to_string(ids, ',') AS member_ids, len(ids)::INTEGER AS n_members, make_timestamp(ending) AS completed_at
FROM bursts ANTI JOIN parts USING (ids)
"""
