WITH s AS (
  SELECT ad_id, source, regexp_replace(coalesce(title, ''), '\A[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+\z', '', 'g') AS title, regexp_replace(coalesce(company, ''), '\A[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+\z', '', 'g') AS company,
    regexp_replace(coalesce(location, ''), '\A[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+\z', '', 'g') AS location, url, posted_at, created_at
  FROM postings
),
sp AS (
  SELECT s.*,
    CASE WHEN strpos(location, ',') > 0 THEN regexp_replace(substr(location, 1, strpos(location, ',') - 1), '\A[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+\z', '', 'g') ELSE location END AS city_raw,
    CASE WHEN strpos(location, ',') > 0 THEN regexp_replace(substr(location, strpos(location, ',') + 1), '\A[\x09-\x0D\x1C-\x20\x85\p{Z}]+|[\x09-\x0D\x1C-\x20\x85\p{Z}]+\z', '', 'g') END AS province_raw
  FROM s
),
cleaned AS (
  SELECT sp.*, city_raw AS city, coalesce(province_raw, '') AS province,
    CASE WHEN regexp_matches(coalesce(province_raw, ''), '(?i)\AProvincia di\x20') THEN 'province'
         WHEN regexp_matches(city_raw, '(?i)\AItalia') THEN 'country'
         ELSE 'city' END AS geo_level,
    strftime(posted_at, '%Y-%m') AS month
  FROM sp
),
as_of_time AS (
  SELECT max(created_at) AS t FROM postings
),
trend AS (
  SELECT coalesce(CAST(posted_at AS TIMESTAMP), created_at) AS tt, location FROM cleaned
),
n AS (SELECT count(*) AS c FROM cleaned)
SELECT 'cleaned' AS dataset, (SELECT c FROM n) AS rows
UNION ALL SELECT 'summary', 1
UNION ALL SELECT 'top_cities', least(15, (SELECT count(DISTINCT city) FROM cleaned WHERE geo_level = 'city'))
UNION ALL SELECT 'top_provinces', least(15, (SELECT count(DISTINCT province) FROM cleaned WHERE geo_level = 'province'))
UNION ALL SELECT 'top_companies', least(15, (SELECT count(DISTINCT company) FROM cleaned WHERE company <> ''))
UNION ALL SELECT 'top_titles', least(15, (SELECT count(DISTINCT title) FROM cleaned))
UNION ALL SELECT 'jobs_by_month', (SELECT count(DISTINCT month) FROM cleaned)
UNION ALL SELECT 'daily_trend', (SELECT count(DISTINCT CAST(tt AS DATE)) FROM trend WHERE tt >= (SELECT t FROM as_of_time) - INTERVAL 90 DAY)
UNION ALL SELECT 'daily_trend_region', (SELECT count(DISTINCT CAST(tt AS DATE)) FROM trend
  WHERE tt >= (SELECT t FROM as_of_time) - INTERVAL 90 DAY AND regexp_matches(location, '(?i)(\A|[^\p{L}\p{N}_])(Rome|Roma|Lazio)([^\p{L}\p{N}_]|\z)'))
