-- Positive sale lines with revenue and the day as text.
SELECT dt, tx_id, category, payment_method, country, amount_eur, ts,
       amount_eur AS revenue, strftime(dt, '%Y-%m-%d') AS logical_date
FROM bronze WHERE amount_eur > 0
