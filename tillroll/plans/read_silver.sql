-- Silver of the range with the fixed six columns plus the day.
SELECT dt, tx_id, category, payment_method, country, amount_eur, ts FROM bronze
