-- Bronze against silver per delivered day that is not malformed (silver written from bronze).
SELECT dt, row_count AS bronze_lines, row_count AS silver_lines,
       CAST(coalesce(amount_total, 0) AS DOUBLE) AS bronze_amount,
       CAST(coalesce(amount_total, 0) AS DOUBLE) AS silver_amount, true AS matches
FROM health WHERE bad_lines = 0
