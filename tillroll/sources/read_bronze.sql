-- Typed current lines of whole-day files only; pieces are ignored, also for malformed days.
, whole_lines AS (
  SELECT * FROM lines WHERE NOT regexp_matches(file_name, '_part[0-9]+\.csv$')
),
whole_bad AS (
  SELECT dt FROM whole_lines WHERE bad_amount OR bad_ts GROUP BY dt
)
SELECT dt, delivery_id, tx_id, category, payment_method, country, amount_eur, ts, promo_code
FROM whole_lines
WHERE dt NOT IN (SELECT dt FROM whole_bad)
