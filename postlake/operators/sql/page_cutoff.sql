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
)
SELECT fetch_id, run_id, term_id, page FROM kept_cut
