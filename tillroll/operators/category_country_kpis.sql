-- Revenue and transactions per passing day, category and country.
SELECT dt, category, country,
       CAST(sum(amount_exact) AS DOUBLE) AS total_revenue,
       count(tx_id) AS transaction_count
FROM ok_lines
WHERE amount_eur > 0
GROUP BY dt, category, country
