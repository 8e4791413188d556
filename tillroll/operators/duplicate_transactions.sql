-- Transaction ids on two or more lines of a day, with their distinct versions.
SELECT dt, tx_id, count(*) AS occurrences,
       count(DISTINCT (category, payment_method, country, amount_eur, ts)) AS versions
FROM bronze WHERE tx_id IS NOT NULL GROUP BY dt, tx_id HAVING count(*) >= 2
