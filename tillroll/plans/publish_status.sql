-- After a backfill, a day is published exactly when it passed the gates.
SELECT dt, CASE WHEN status = 'ok' THEN 'ready' ELSE 'missing' END AS status FROM day_status
