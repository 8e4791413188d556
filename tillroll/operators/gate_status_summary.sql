-- Days per gate outcome.
SELECT status, count(*) AS days, min(dt) AS first_day, max(dt) AS last_day
FROM day_status GROUP BY status
