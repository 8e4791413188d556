-- Revenue, transactions and active days per category and country over the range.
SELECT category, country, CAST(sum(amount_exact) AS DOUBLE) AS total_revenue,
       count(tx_id) AS transaction_count, count(DISTINCT dt) AS active_days
FROM ok_lines WHERE amount_eur > 0 GROUP BY category, country
