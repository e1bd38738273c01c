WITH r AS (
  SELECT DISTINCT load_id, row_no, n_fields, id, title, company, location, created, redirect_url FROM load_rows
),
t AS (
  SELECT load_id, row_no, n_fields,
    regexp_replace(coalesce(id, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS id,
    regexp_replace(coalesce(title, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS title,
    regexp_replace(coalesce(company, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS company,
    regexp_replace(coalesce(location, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS location,
    regexp_replace(coalesce(created, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS created,
    regexp_replace(coalesce(redirect_url, ''), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS redirect_url
  FROM r
),
v AS (
  SELECT *,
    CASE WHEN n_fields < 6 THEN 'short_row'
         WHEN id = '' OR title = '' OR location = '' OR redirect_url = '' THEN 'missing_required'
         WHEN NOT (regexp_matches(id, '\A[+-]?[0-9]+\z') AND TRY_CAST(id AS BIGINT) IS NOT NULL) THEN 'bad_id' END AS reason
  FROM t
),
a AS (
  SELECT load_id, row_no, id AS id_text, TRY_CAST(id AS BIGINT) AS ad_id, title, company, location,
    redirect_url AS url, created,
    CASE WHEN regexp_matches(created, '\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{0,9})?)?([Zz]|[+-]((0[0-9]|1[0-7])(:[0-5][0-9](:[0-5][0-9])?)?|18(:00(:00)?)?))\z') THEN TRY_CAST(substr(created, 1, 10) AS DATE) END AS posted_at
  FROM v WHERE reason IS NULL
),
b AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY load_id, ad_id ORDER BY row_no DESC) = 1
)
SELECT b.load_id, b.ad_id, b.row_no, l.source, l.load_ts, b.title, b.company, b.location, b.url, b.posted_at
FROM b JOIN load_runs l ON l.load_id = b.load_id
