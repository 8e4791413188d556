-- Each category's share and rank of a passing day's revenue.
, g AS (
  SELECT dt, category, sum(amount_exact) AS r FROM ok_lines WHERE amount_eur > 0 GROUP BY dt, category
)
SELECT dt, category, CAST(r AS DOUBLE) AS total_revenue,
       CAST(r AS DOUBLE) / CAST(sum(r) OVER (PARTITION BY dt) AS DOUBLE) AS revenue_share,
       CAST(rank() OVER (PARTITION BY dt ORDER BY r DESC) AS INTEGER) AS rank
FROM g
