WITH l AS (
  SELECT load_id FROM load_runs ORDER BY load_ts, load_id LIMIT 1
)
SELECT DISTINCT row_no, n_fields, id, title, company, location, created, redirect_url
FROM load_rows WHERE load_id = (SELECT load_id FROM l)
ORDER BY row_no LIMIT 5
