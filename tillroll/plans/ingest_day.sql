-- Ingest outcome (row gate only) of the sample days.
SELECT strftime(dt, '%Y-%m-%d') AS logical_date, row_count, amount_sum,
       CASE WHEN status IN ('missing', 'malformed', 'too_few_rows') THEN status ELSE 'ok' END AS status
FROM day_status
WHERE dt IN (DATE '2026-04-24', DATE '2026-04-01', DATE '2026-03-19', DATE '2026-03-14')
