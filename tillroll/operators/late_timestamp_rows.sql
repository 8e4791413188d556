-- Lines whose sale date differs from their file's day.
SELECT dt, delivery_id, tx_id, ts, CAST(date_diff('day', dt, CAST(ts AS DATE)) AS INTEGER) AS days_off
FROM bronze WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> dt
