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
)
SELECT ad_id, source, title, company, location, url, posted_at, created_at, city_raw, province_raw, city, province, geo_level, month FROM cleaned
