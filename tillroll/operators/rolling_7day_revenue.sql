-- Category revenue over the seven calendar days ending on each passing day.
, g AS (
  SELECT dt, category, sum(amount_exact) AS r FROM ok_lines WHERE amount_eur > 0 GROUP BY dt, category
),
okd AS (SELECT dt FROM day_status WHERE status = 'ok')
SELECT c.dt, c.category,
       CAST((SELECT sum(h.r) FROM g h WHERE h.category IS NOT DISTINCT FROM c.category
              AND h.dt BETWEEN c.dt - INTERVAL 6 DAY AND c.dt) AS DOUBLE) AS revenue_7d,
       CAST((SELECT count(*) FROM okd WHERE okd.dt BETWEEN c.dt - INTERVAL 6 DAY AND c.dt) AS INTEGER) AS days_counted
FROM g c
