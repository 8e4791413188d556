-- Revenue and transactions per passing day.
SELECT dt, CAST(sum(amount_exact) AS DOUBLE) AS total_revenue, count(tx_id) AS total_transactions
FROM ok_lines WHERE amount_eur > 0 GROUP BY dt
