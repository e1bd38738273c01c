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
walks AS (
  SELECT *, row_number() OVER o AS seq, lead(day) OVER o AS next_day
  FROM (
    SELECT w.term_id, w.run_id, min(q.fetched_at) AS began, CAST(min(q.fetched_at) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM walk w JOIN ends e ON e.run_id = w.run_id AND e.term_id = w.term_id AND e.state = 'empty'
    JOIN q ON q.fetch_id = w.fetch_id
    GROUP BY w.term_id, w.run_id
  )
  WINDOW o AS (PARTITION BY term_id ORDER BY began, run_id)
),
ads AS (
  SELECT w.term_id, w.run_id, unnest(json_extract_string(q.body, '$.results[*].id')) AS id
  FROM walk w JOIN q ON q.fetch_id = w.fetch_id
  WHERE w.state = 'next'
),
listed AS (
  SELECT DISTINCT a.term_id, w.seq, w.day, w.next_day,
    TRY_CAST(regexp_replace(a.id, '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS BIGINT) AS ad_id
  FROM ads a JOIN walks w ON w.term_id = a.term_id AND w.run_id = a.run_id
  WHERE regexp_matches(a.id, '\A[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z')
),
lives AS (
  SELECT term_id, ad_id, arg_max(next_day IS NOT NULL, seq) AS closed,
    date_diff('day', arg_min(day, seq), arg_max(coalesce(next_day, day), seq)) AS days
  FROM listed WHERE ad_id IS NOT NULL GROUP BY term_id, ad_id HAVING min(seq) > 1
),
steps AS (
  SELECT c.term_id, c.days, c.closed,
    (SELECT count(*) FROM lives l WHERE l.term_id = c.term_id AND l.days >= c.days) AS at_risk
  FROM (SELECT term_id, days, count(*) AS closed FROM lives WHERE closed GROUP BY term_id, days) c
)
SELECT term_id, CAST(days AS INTEGER) AS days, at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY term_id ORDER BY days) AS open_share
FROM steps
