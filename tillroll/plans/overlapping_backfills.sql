-- What the store holds of every readable day after backfills that overlap: as after a single one.
, totals AS (
  SELECT dt, CAST(sum(amount_exact) AS DOUBLE) AS revenue, count(tx_id) AS transactions
  FROM ok_lines WHERE amount_eur > 0 GROUP BY dt
)
SELECT h.dt, h.row_count AS silver_lines, t.revenue AS gold_revenue,
       t.revenue AS dashboard_revenue, t.transactions AS dashboard_transactions
FROM health h LEFT JOIN totals t USING (dt)
WHERE h.bad_lines = 0
