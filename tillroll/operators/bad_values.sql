-- Every unparseable amount or sale time of the current lines.
SELECT dt, delivery_id, file_name, 'amount_eur' AS column_name, amount_text AS value FROM lines WHERE bad_amount
UNION ALL
SELECT dt, delivery_id, file_name, 'ts' AS column_name, ts_text AS value FROM lines WHERE bad_ts
