-- Category revenue per passing day against the category's daily target.
, rev AS (
  SELECT dt, category, sum(amount_exact) AS r FROM ok_lines WHERE amount_eur > 0 GROUP BY dt, category
)
SELECT rev.dt, rev.category, CAST(rev.r AS DOUBLE) AS total_revenue, t.target_revenue_eur,
       CASE WHEN t.target_revenue_eur IS NULL OR t.target_revenue_eur = 0 THEN NULL
            ELSE CAST(rev.r AS DOUBLE) / t.target_revenue_eur END AS attainment
FROM rev LEFT JOIN category_targets t ON rev.category = t.category
