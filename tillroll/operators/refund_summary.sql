-- Refund lines and their returned total per day that is not malformed and category.
SELECT dt, category, count(*) AS refund_lines, CAST(sum(-amount_exact) AS DOUBLE) AS refund_total
FROM bronze WHERE amount_eur < 0 GROUP BY dt, category
