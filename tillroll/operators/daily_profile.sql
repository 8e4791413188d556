-- Line count and exact amount sum of every delivered day that is not malformed.
SELECT dt, row_count, CAST(coalesce(amount_total, 0) AS DOUBLE) AS amount_sum
FROM health WHERE bad_lines = 0
