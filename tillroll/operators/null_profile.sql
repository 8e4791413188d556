-- Empty fields per day that is not malformed and column.
, cols AS (
  SELECT * FROM (VALUES ('tx_id'), ('category'), ('payment_method'), ('country'), ('amount_eur'), ('ts')) v(column_name)
),
per AS (
  SELECT h.dt, c.column_name, h.row_count AS lines,
         (SELECT count(*) FROM lines l WHERE l.dt = h.dt AND CASE c.column_name
              WHEN 'tx_id' THEN l.tx_id IS NULL WHEN 'category' THEN l.category IS NULL
              WHEN 'payment_method' THEN l.payment_method IS NULL WHEN 'country' THEN l.country IS NULL
              WHEN 'amount_eur' THEN l.amount_text IS NULL ELSE l.ts_text IS NULL END) AS nulls
  FROM health h, cols c WHERE h.bad_lines = 0
)
SELECT dt, column_name, lines, nulls, CASE WHEN lines = 0 THEN NULL ELSE CAST(nulls AS DOUBLE) / lines END AS null_rate
FROM per
