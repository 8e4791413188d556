-- Positive sale lines of days that are not malformed.
SELECT dt, delivery_id, tx_id, category, payment_method, country, amount_eur, ts, promo_code
FROM bronze WHERE amount_eur > 0
