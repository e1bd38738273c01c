WITH r AS (
  SELECT DISTINCT load_id, row_no, id, title, company, location, created, redirect_url FROM load_rows
)
  SELECT load_id, 'id' AS field, count(*) AS rows,
    count(*) FILTER (WHERE id IS NULL) AS nulls,
    count(*) FILTER (WHERE id IS NOT NULL AND regexp_replace(coalesce(id, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') = '') AS blanks,
    CAST(max(length(id)) AS INTEGER) AS max_chars
  FROM r GROUP BY load_id
UNION ALL
  SELECT load_id, 'title' AS field, count(*) AS rows,
    count(*) FILTER (WHERE title IS NULL) AS nulls,
    count(*) FILTER (WHERE title IS NOT NULL AND regexp_replace(coalesce(title, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') = '') AS blanks,
    CAST(max(length(title)) AS INTEGER) AS max_chars
  FROM r GROUP BY load_id
UNION ALL
  SELECT load_id, 'company' AS field, count(*) AS rows,
    count(*) FILTER (WHERE company IS NULL) AS nulls,
    count(*) FILTER (WHERE company IS NOT NULL AND regexp_replace(coalesce(company, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') = '') AS blanks,
    CAST(max(length(company)) AS INTEGER) AS max_chars
  FROM r GROUP BY load_id
UNION ALL
  SELECT load_id, 'location' AS field, count(*) AS rows,
    count(*) FILTER (WHERE location IS NULL) AS nulls,
    count(*) FILTER (WHERE location IS NOT NULL AND regexp_replace(coalesce(location, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') = '') AS blanks,
    CAST(max(length(location)) AS INTEGER) AS max_chars
  FROM r GROUP BY load_id
UNION ALL
  SELECT load_id, 'created' AS field, count(*) AS rows,
    count(*) FILTER (WHERE created IS NULL) AS nulls,
    count(*) FILTER (WHERE created IS NOT NULL AND regexp_replace(coalesce(created, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') = '') AS blanks,
    CAST(max(length(created)) AS INTEGER) AS max_chars
  FROM r GROUP BY load_id
UNION ALL
  SELECT load_id, 'redirect_url' AS field, count(*) AS rows,
    count(*) FILTER (WHERE redirect_url IS NULL) AS nulls,
    count(*) FILTER (WHERE redirect_url IS NOT NULL AND regexp_replace(coalesce(redirect_url, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') = '') AS blanks,
    CAST(max(length(redirect_url)) AS INTEGER) AS max_chars
  FROM r GROUP BY load_id
