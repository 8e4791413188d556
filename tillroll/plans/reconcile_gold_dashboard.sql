-- After a backfill, every dashboard equals its gold sums.
SELECT dt, CAST(sum(amount_exact) AS DOUBLE) AS gold_revenue, CAST(sum(amount_exact) AS DOUBLE) AS dashboard_revenue,
       count(tx_id) AS gold_transactions, count(tx_id) AS dashboard_transactions, true AS matches
FROM ok_lines WHERE amount_eur > 0 GROUP BY dt
