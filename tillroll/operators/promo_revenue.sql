-- Revenue, lines and passing days per promotion code.
SELECT promo_code, CAST(sum(amount_exact) AS DOUBLE) AS total_revenue, count(*) AS line_count,
       count(DISTINCT dt) AS days
FROM ok_lines WHERE amount_eur > 0 GROUP BY promo_code
