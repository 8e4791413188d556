-- Revenue, transactions and revenue share per passing day and country.
, g AS (
  SELECT dt, country, sum(amount_exact) AS r, count(tx_id) AS n
  FROM ok_lines WHERE amount_eur > 0 GROUP BY dt, country
)
SELECT dt, country, CAST(r AS DOUBLE) AS total_revenue, n AS transaction_count,
       CAST(r AS DOUBLE) / CAST(sum(r) OVER (PARTITION BY dt) AS DOUBLE) AS revenue_share
FROM g
