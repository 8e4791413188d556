-- What every arrival adds per category and country, and whether it is in force on a passing day.
SELECT n.delivery_id, r.category, r.country, n.dt,
       CAST(sum(TRY_CAST(r.amount_eur AS DECIMAL(38,16))) AS DOUBLE) AS total_revenue,
       count(r.tx_id) AS transaction_count,
       n.delivery_id IN (SELECT delivery_id FROM cur) AND s.status = 'ok' AS published
FROM named n JOIN delivery_rows r USING (delivery_id) JOIN day_status s USING (dt)
WHERE regexp_full_match(r.amount_eur, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(r.amount_eur AS DECIMAL(38,16)) > 0
GROUP BY n.delivery_id, r.category, r.country, n.dt, s.status
