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
)
SELECT fetch_id, run_id, term_id, page, status, fetched_at, received_at, body,
  CASE WHEN status <> 200 THEN 'http_status' WHEN body IS NULL THEN 'no_body' ELSE 'bad_json' END AS reason
FROM q
WHERE status <> 200 OR body IS NULL OR NOT parsed
