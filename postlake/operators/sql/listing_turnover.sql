WITH RECURSIVE f AS (
  SELECT DISTINCT fetch_id, run_id, term_id, page, status, fetched_at, received_at, body
  FROM search_pages
),
p AS (
  SELECT *,
    CASE WHEN body IS NULL THEN false
         WHEN NOT json_valid(body) THEN false
         ELSE json_type(body) = 'OBJECT' END AS parsed
  FROM f
),
q AS (
  SELECT *,
    CAST(CASE WHEN parsed THEN
           CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') ELSE 0 END
         ELSE 0 END AS INTEGER) AS n_results,
    status = 200 AND parsed AS usable
  FROM p
),
grid AS (
  SELECT r.run_id, t.term_id, t.max_pages
  FROM (SELECT DISTINCT run_id FROM search_pages) r
  CROSS JOIN (SELECT term_id, max_pages FROM search_terms WHERE active) t
),
walk AS (
  SELECT g.run_id, g.term_id, g.max_pages, 1 AS page, q.fetch_id, q.n_results,
    CASE WHEN q.fetch_id IS NULL THEN 'stopped'
         WHEN NOT q.usable THEN 'failed'
         WHEN q.n_results = 0 THEN 'empty'
         WHEN 1 >= g.max_pages THEN 'cap'
         ELSE 'next' END AS state
  FROM grid g
  LEFT JOIN q ON q.run_id = g.run_id AND q.term_id = g.term_id AND q.page = 1
  UNION ALL
  SELECT w.run_id, w.term_id, w.max_pages, w.page + 1, q.fetch_id, q.n_results,
    CASE WHEN q.fetch_id IS NULL THEN 'stopped'
         WHEN NOT q.usable THEN 'failed'
         WHEN q.n_results = 0 THEN 'empty'
         WHEN w.page + 1 >= w.max_pages THEN 'cap'
         ELSE 'next' END
  FROM walk w
  LEFT JOIN q ON q.run_id = w.run_id AND q.term_id = w.term_id AND q.page = w.page + 1
  WHERE w.state = 'next'
),
ends AS (
  SELECT * FROM walk WHERE state <> 'next'
),
outcome AS (
  SELECT run_id,
    CASE WHEN bool_or(state = 'failed') THEN 'failed'
         WHEN bool_or(state = 'stopped') THEN 'stopped'
         ELSE 'complete' END AS outcome
  FROM ends GROUP BY run_id
),
kept_walk AS (
  SELECT w.run_id, w.term_id, w.page, w.fetch_id, w.n_results
  FROM walk w JOIN outcome o ON o.run_id = w.run_id
  WHERE w.state IN ('next', 'cap') AND o.outcome = 'complete'
),
ads AS (
  SELECT fetch_id, run_id, term_id, page, fetched_at,
         unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos,
         unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS a
  FROM q
  WHERE usable AND n_results > 0
),
hits AS (
  SELECT fetch_id, run_id, term_id, page, CAST(pos AS INTEGER) AS pos, fetched_at,
         json_extract_string(a, '$.id') AS id,
         json_extract_string(a, '$.title') AS title,
         json_extract_string(a, '$.company.display_name') AS company,
         json_extract_string(a, '$.location.display_name') AS location,
         json_extract_string(a, '$.created') AS created,
         json_extract_string(a, '$.redirect_url') AS redirect_url
  FROM ads
),
runs AS (
  SELECT o.run_id, min(s.fetched_at) AS started_at, row_number() OVER (ORDER BY min(s.fetched_at), o.run_id) AS n
  FROM outcome o JOIN search_pages s ON s.run_id = o.run_id WHERE o.outcome = 'complete' GROUP BY o.run_id
),
listed AS (
  SELECT DISTINCT runs.n, TRY_CAST(x.t AS BIGINT) AS ad_id
  FROM (
    SELECT h.run_id, regexp_replace(coalesce(h.id, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS t
    FROM hits h SEMI JOIN kept_walk k ON k.fetch_id = h.fetch_id
  ) x JOIN runs ON runs.run_id = x.run_id
  WHERE regexp_matches(x.t, '\A[+-]?[0-9]+\z') AND TRY_CAST(x.t AS BIGINT) IS NOT NULL
)
SELECT r.run_id, r.started_at,
  (SELECT count(*) FROM listed l WHERE l.n = r.n) AS listed,
  (SELECT count(*) FROM listed l WHERE l.n = r.n
    AND NOT EXISTS (SELECT 1 FROM listed e WHERE e.ad_id = l.ad_id AND e.n < r.n)) AS opened,
  (SELECT count(*) FROM listed l WHERE l.n = r.n
    AND EXISTS (SELECT 1 FROM listed e WHERE e.ad_id = l.ad_id AND e.n < r.n - 1)
    AND NOT EXISTS (SELECT 1 FROM listed e WHERE e.ad_id = l.ad_id AND e.n = r.n - 1)) AS returned,
  (SELECT count(*) FROM listed l WHERE l.n = r.n - 1
    AND NOT EXISTS (SELECT 1 FROM listed e WHERE e.ad_id = l.ad_id AND e.n = r.n)) AS closed
FROM runs r
