WITH r AS (
  SELECT DISTINCT load_id, row_no, id, title, company, location, created, redirect_url FROM load_rows
)
SELECT load_id, row_number() OVER (PARTITION BY load_id ORDER BY row_no) AS row_no,
  coalesce(id, '') AS id, coalesce(title, '') AS title, coalesce(company, '') AS company,
  coalesce(location, '') AS location, coalesce(created, '') AS created, coalesce(redirect_url, '') AS redirect_url
FROM r
