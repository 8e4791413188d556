-- Gold rows with subtotals by day and category, by day and overall.
, gold AS (
  SELECT dt, category, country, sum(amount_exact) AS r, count(tx_id) AS n
  FROM ok_lines WHERE amount_eur > 0 GROUP BY dt, category, country
)
SELECT CASE grouping(dt, category, country) WHEN 0 THEN 'dt_category_country' WHEN 1 THEN 'dt_category'
            WHEN 3 THEN 'dt' ELSE 'all' END AS level,
       dt, category, country, CAST(sum(r) AS DOUBLE) AS total_revenue, sum(n) AS transaction_count
FROM gold GROUP BY ROLLUP (dt, category, country)
