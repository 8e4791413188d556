-- Positive lines and revenue per passing day, category and amount band.
, b AS (
  SELECT dt, category, amount_exact,
         CASE WHEN amount_exact < 10 THEN 'under_10' WHEN amount_exact < 50 THEN '10_to_50'
              WHEN amount_exact < 200 THEN '50_to_200' WHEN amount_exact < 1000 THEN '200_to_1000'
              ELSE '1000_plus' END AS band
  FROM ok_lines WHERE amount_eur > 0
)
SELECT dt, category, band, count(*) AS line_count, CAST(sum(amount_exact) AS DOUBLE) AS total_revenue
FROM b GROUP BY dt, category, band
