-- Counting arrivals more than 48 hours after their day closed.
SELECT delivery_id, file_name, dt, arrived_at,
       date_diff('microsecond', CAST(dt + INTERVAL 1 DAY AS TIMESTAMP), arrived_at) / 3600000000.0 AS hours_late
FROM named
WHERE date_diff('microsecond', CAST(dt + INTERVAL 1 DAY AS TIMESTAMP), arrived_at) > 48 * 3600000000
