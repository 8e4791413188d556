-- Ungated KPIs of every day that is not malformed, over all deliveries.
SELECT dt, category, country, CAST(sum(amount_exact) AS DOUBLE) AS total_revenue, count(tx_id) AS transaction_count
FROM bronze WHERE amount_eur > 0 GROUP BY dt, category, country
