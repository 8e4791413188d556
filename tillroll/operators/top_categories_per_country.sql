-- The three best-selling categories of each country over the range.
, g AS (
  SELECT country, category, sum(amount_exact) AS r FROM ok_lines WHERE amount_eur > 0 GROUP BY country, category
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY r DESC, category ASC NULLS LAST) AS rk FROM g
)
SELECT country, CAST(rk AS INTEGER) AS rank, category, CAST(r AS DOUBLE) AS total_revenue
FROM ranked WHERE rk <= 3
