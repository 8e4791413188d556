-- Revenue and transactions per month, category and country over passing days.
, okd AS (SELECT date_trunc('month', dt) AS m, count(*) AS ok_days FROM day_status WHERE status = 'ok' GROUP BY 1)
SELECT CAST(date_trunc('month', l.dt) AS DATE) AS month, category, country,
       CAST(sum(amount_exact) AS DOUBLE) AS total_revenue, count(tx_id) AS transaction_count,
       any_value(okd.ok_days) AS ok_days
FROM ok_lines l JOIN okd ON date_trunc('month', l.dt) = okd.m
WHERE amount_eur > 0 GROUP BY 1, 2, 3
