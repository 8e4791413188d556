-- Card sales per passing day, country and whether the category has a target.
SELECT dt, country,
       coalesce(category IN (SELECT category FROM category_targets), false) AS has_target,
       CAST(sum(amount_exact) AS DOUBLE) AS total_revenue,
       count(tx_id) AS transaction_count
FROM ok_lines
WHERE amount_eur > 0 AND payment_method = 'card'
GROUP BY ALL
