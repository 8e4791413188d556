-- The export read back equals the current lines of every day that is not malformed.
SELECT dt, tx_id, category, payment_method, country, amount_eur, ts FROM bronze
