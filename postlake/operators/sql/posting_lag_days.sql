SELECT CAST(CAST(created_at AS DATE) - posted_at AS INTEGER) AS lag_days, count(*) AS count
FROM postings WHERE posted_at IS NOT NULL GROUP BY 1
