-- Silver read back: the typed current lines of every day that is not malformed.
SELECT dt, delivery_id, tx_id, category, payment_method, country, amount_eur, ts, promo_code FROM bronze
