-- Revenue and positive lines per passing day and payment method, with line share.
, g AS (
  SELECT dt, payment_method, sum(amount_exact) AS r, count(*) AS n
  FROM ok_lines WHERE amount_eur > 0 GROUP BY dt, payment_method
)
SELECT dt, payment_method, CAST(r AS DOUBLE) AS total_revenue, n AS line_count,
       CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY dt) AS line_share
FROM g
