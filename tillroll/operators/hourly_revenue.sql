-- Revenue and lines per passing day and hour of the written sale time.
SELECT dt, CAST(hour(ts) AS INTEGER) AS hour, CAST(sum(amount_exact) AS DOUBLE) AS total_revenue,
       count(*) AS line_count
FROM ok_lines WHERE amount_eur > 0 AND ts IS NOT NULL GROUP BY dt, hour(ts)
