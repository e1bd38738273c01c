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
)
SELECT e.run_id, e.term_id, CAST(e.max_pages AS INTEGER) AS max_pages,
  (SELECT CAST(coalesce(sum(q.n_results), 0) AS BIGINT) FROM q
   WHERE q.run_id = e.run_id AND q.term_id = e.term_id AND q.page BETWEEN 1 AND e.max_pages) AS hits
FROM ends e WHERE e.state = 'cap'
