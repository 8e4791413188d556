-- Status row of every calendar day after a backfill.
, totals AS (
  SELECT dt, CAST(sum(amount_exact) AS DOUBLE) AS total_revenue, count(tx_id) AS total_transactions
  FROM ok_lines WHERE amount_eur > 0 GROUP BY dt
)
SELECT s.dt, s.status, s.row_count, s.amount_sum, t.total_revenue, t.total_transactions
FROM day_status s LEFT JOIN totals t USING (dt)
