WITH f AS (SELECT DISTINCT fetch_id, run_id, fetched_at, received_at FROM search_pages),
d AS (SELECT run_id, epoch_us(received_at) - epoch_us(fetched_at) AS us FROM f)
SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE us > 3600000000) AS late_pages,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY run_id
