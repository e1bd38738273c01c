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
sight AS (
  SELECT fetch_id, run_id, term_id, pos, fetched_at, regexp_replace(coalesce(id, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS t FROM hits
),
valid AS (
  SELECT CAST(t AS BIGINT) AS ad_id, fetch_id, run_id, term_id, pos, fetched_at FROM sight
  WHERE regexp_matches(t, '\A[+-]?[0-9]+\z') AND TRY_CAST(t AS BIGINT) IS NOT NULL
)
SELECT ad_id, fetched_at AS first_seen_at, fetch_id, run_id, term_id FROM valid
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY fetched_at, fetch_id, pos) = 1
