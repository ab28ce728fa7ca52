"""Equivalent DuckDB queries for the corpus jobs that can be fully expressed in SQL."""

FIRST_OCCURRENCES = r"""
WITH texts AS (
  SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS place
  FROM (SELECT DISTINCT doc_id, text FROM documents)),
words AS (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts),
windows AS (
  SELECT *, md5(string_agg(word, ' ') OVER ahead) AS passage, count(*) OVER ahead = 20 AS is_whole
  FROM words WINDOW ahead AS (PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
ranked AS (
  SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY place, position) > 1 AS repeats FROM windows),
judged AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY place ORDER BY position ROWS 19 PRECEDING) AS goes FROM ranked),
kept AS (
  SELECT place, count(*) FILTER (goes) AS n_removed, string_agg(word, ' ' ORDER BY position) FILTER (NOT goes) AS kept
  FROM judged GROUP BY place)
SELECT d.doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM documents d
JOIN texts t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND d.text IS NOT DISTINCT FROM t.text
LEFT JOIN kept USING (place)
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
         ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
located AS (
  SELECT page_id, row_number() OVER () AS place,
         translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(r.host || r.path) DESC) = 1
"""

BEST_DOCUMENTS = r"""
WITH texts AS (
  SELECT false AS is_item, row_number() OVER () AS place, doc_id AS id, text FROM documents
  UNION ALL SELECT true, 0, item_id, text FROM benchmark),
terms AS (
  SELECT is_item, place, id, term, count(*) AS tf
  FROM texts, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS found(term)
  GROUP BY ALL),
postings AS (
  SELECT place, id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY place) AS n, count(*) OVER (PARTITION BY term) AS df,
         count(DISTINCT place) OVER () AS n_docs, sum(tf) OVER () AS n_terms
  FROM terms WHERE NOT is_item),
scores AS (
  SELECT i.id AS item_id, p.place, doc_id,
         sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
             * (1000000000 * p.tf // (1000 * p.tf + 8 * (10 + 90 * n * n_docs // n_terms))))::BIGINT AS score
  FROM terms i JOIN postings p USING (term) WHERE is_item GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
