-- Category revenue next to the previous calendar day's.
, g AS (
  SELECT dt, category, sum(amount_exact) AS r FROM ok_lines WHERE amount_eur > 0 GROUP BY dt, category
)
SELECT c.dt, c.category, CAST(c.r AS DOUBLE) AS total_revenue, CAST(p.r AS DOUBLE) AS previous_revenue,
       CAST(c.r - p.r AS DOUBLE) AS change, CAST(c.r - p.r AS DOUBLE) / CAST(p.r AS DOUBLE) AS change_ratio
FROM g c LEFT JOIN g p ON p.dt = c.dt - INTERVAL 1 DAY AND p.category IS NOT DISTINCT FROM c.category
