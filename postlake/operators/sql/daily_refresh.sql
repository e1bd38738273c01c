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
ingested AS (
  SELECT h.run_id, h.term_id, h.page, h.pos, h.id, h.title, h.company, h.location, h.created, h.redirect_url
  FROM hits h SEMI JOIN kept_walk k ON k.fetch_id = h.fetch_id
  QUALIFY row_number() OVER (PARTITION BY h.run_id, h.id ORDER BY h.term_id, h.page, h.pos) = 1
),
staged AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY term_id, page, pos) AS row_no,
    regexp_replace(coalesce(id, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS id, regexp_replace(coalesce(title, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS title, regexp_replace(coalesce(company, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS company,
    regexp_replace(coalesce(location, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS location, regexp_replace(coalesce(created, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS created, regexp_replace(coalesce(redirect_url, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS redirect_url
  FROM ingested
),
a AS (
  SELECT run_id, row_no, TRY_CAST(id AS BIGINT) AS ad_id, title, company, location, redirect_url AS url,
    CASE WHEN regexp_matches(created, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{0,9})?)?([Zz]|[+-]((0[0-9]|1[0-7])(:[0-5][0-9](:[0-5][0-9])?)?|18(:00(:00)?)?))\z') THEN TRY_CAST(substr(created, 1, 10) AS DATE) END AS posted_at
  FROM staged
  WHERE id <> '' AND title <> '' AND location <> '' AND redirect_url <> '' AND (regexp_matches(id, '\A[+-]?[0-9]+\z') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
),
b AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY run_id, ad_id ORDER BY row_no DESC) = 1
),
times AS (
  SELECT run_id, min(fetched_at) AS first_fetch, CAST(timezone('UTC', max(fetched_at)) AS TIMESTAMP) AS load_ts
  FROM search_pages GROUP BY run_id
),
c0 AS (
  SELECT t.run_id, t.load_ts, row_number() OVER (ORDER BY t.first_fetch, t.run_id) AS seq
  FROM times t JOIN outcome o ON o.run_id = t.run_id WHERE o.outcome = 'complete'
),
c AS (SELECT * FROM c0 WHERE seq = (SELECT max(seq) FROM c0)),
batch AS (
  SELECT b.ad_id, c.seq, 'board_it' AS source, b.title, b.company, b.location, b.url, b.posted_at, c.load_ts
  FROM b JOIN c ON c.run_id = b.run_id
),
vers AS (
  SELECT ad_id, 0 AS seq, source, title, company, location, url, posted_at, created_at FROM postings
  UNION ALL
  SELECT ad_id, seq, source, title, company, location, url, posted_at, load_ts FROM batch
)
SELECT ad_id, source, title, company, location, url, posted_at,
  first_value(created_at) OVER (PARTITION BY ad_id ORDER BY seq) AS created_at
FROM vers
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY seq DESC) = 1
