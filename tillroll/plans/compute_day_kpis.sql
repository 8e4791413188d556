-- Ungated dashboards of two days computed from their silver.
, days AS (SELECT dt FROM health WHERE bad_lines = 0 AND dt IN (DATE '2026-04-24', DATE '2026-04-11')),
pos AS (SELECT dt, sum(amount_exact) AS r, count(tx_id) AS n, count(*) AS k FROM bronze WHERE amount_eur > 0 GROUP BY dt)
SELECT d.dt, CASE WHEN coalesce(p.k, 0) > 0 THEN 'ok' ELSE 'empty' END AS status,
       strftime(d.dt, '%Y-%m-%d') AS logical_date, CAST(coalesce(p.r, 0) AS DOUBLE) AS total_revenue,
       coalesce(p.n, 0) AS total_transactions
FROM days d LEFT JOIN pos p USING (dt)
