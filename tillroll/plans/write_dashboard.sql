-- Dashboards read back: one object per passing day.
SELECT dt, 'ok' AS status, strftime(dt, '%Y-%m-%d') AS logical_date,
       CAST(sum(amount_exact) AS DOUBLE) AS total_revenue, count(tx_id) AS total_transactions
FROM ok_lines WHERE amount_eur > 0 GROUP BY dt
