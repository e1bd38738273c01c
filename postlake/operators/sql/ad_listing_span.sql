WITH f AS (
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
flags AS (
  SELECT *, usable AND n_results = 0 AS empty FROM q
),
cut AS (
  SELECT run_id, term_id, min(page) FILTER (WHERE empty) AS cutoff FROM flags GROUP BY run_id, term_id
),
kept_cut AS (
  SELECT flags.fetch_id, flags.run_id, flags.term_id, flags.page
  FROM flags
  JOIN cut ON cut.run_id = flags.run_id AND cut.term_id = flags.term_id
  JOIN search_terms t ON t.term_id = flags.term_id
  WHERE (cut.cutoff IS NULL OR flags.page < cut.cutoff) AND flags.page <= t.max_pages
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
ids AS (
  SELECT h.run_id, h.fetched_at, regexp_replace(coalesce(h.id, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS t
  FROM hits h SEMI JOIN kept_cut k ON k.fetch_id = h.fetch_id
)
SELECT CAST(t AS BIGINT) AS ad_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT run_id) AS runs, count(*) AS hits
FROM ids WHERE regexp_matches(t, '\A[+-]?[0-9]+\z') AND TRY_CAST(t AS BIGINT) IS NOT NULL
GROUP BY 1
