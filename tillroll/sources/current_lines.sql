-- Current lines of the delivery tables, in DuckDB SQL, with the same rules as
-- the bronze layer: counting file names, latest arrival per name, parse rules,
-- day health and gate status. Query files continue this WITH block.
WITH
named AS (
  SELECT delivery_id, file_name, arrived_at, header,
         CAST(try_strptime(regexp_extract(file_name, '^transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS dt
  FROM deliveries
  WHERE regexp_full_match(file_name, 'transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}(_part[0-9]+)?\.csv')
),
cur AS (
  SELECT * FROM named
  WHERE dt BETWEEN DATE ':start' AND DATE ':end'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, delivery_id DESC) = 1
),
lines AS (
  SELECT c.dt, r.delivery_id, c.file_name, r.tx_id, r.category, r.payment_method, r.country,
         r.amount_eur AS amount_text, r.ts AS ts_text,
         CASE WHEN regexp_full_match(r.amount_eur, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(r.amount_eur AS DECIMAL(38,16)) END AS amount_exact,
         CASE WHEN regexp_full_match(r.amount_eur, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(r.amount_eur AS DOUBLE) END AS amount_eur,
         CASE WHEN regexp_full_match(r.ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(r.ts AS TIMESTAMP) END AS ts,
         r.promo_code,
         (r.amount_eur IS NOT NULL AND NOT coalesce(regexp_full_match(r.amount_eur, '-?[0-9]+(\.[0-9]+)?')
              AND TRY_CAST(r.amount_eur AS DECIMAL(38,16)) IS NOT NULL, false)) AS bad_amount,
         (r.ts IS NOT NULL AND NOT coalesce(regexp_full_match(r.ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              AND TRY_CAST(r.ts AS TIMESTAMP) IS NOT NULL, false)) AS bad_ts
  FROM delivery_rows r JOIN cur c USING (delivery_id)
),
health AS (
  SELECT d.dt, count(l.delivery_id) AS row_count, sum(l.amount_exact) AS amount_total,
         count(l.delivery_id) FILTER (WHERE l.bad_amount OR l.bad_ts) AS bad_lines
  FROM (SELECT DISTINCT dt FROM cur) d LEFT JOIN lines l USING (dt)
  GROUP BY d.dt
),
cal AS (
  SELECT CAST(range AS DATE) AS dt
  FROM range(DATE ':start', DATE ':end' + INTERVAL 1 DAY, INTERVAL 1 DAY)
),
day_status AS (
  SELECT cal.dt, coalesce(h.row_count, 0) AS row_count,
         CASE WHEN h.dt IS NULL THEN 0.0
              WHEN h.bad_lines > 0 THEN NULL
              ELSE CAST(coalesce(h.amount_total, 0) AS DOUBLE) END AS amount_sum,
         CASE WHEN h.dt IS NULL THEN 'missing'
              WHEN h.bad_lines > 0 THEN 'malformed'
              WHEN h.row_count < 10 THEN 'too_few_rows'
              WHEN coalesce(h.amount_total, 0) < 0.01 THEN 'low_revenue'
              ELSE 'ok' END AS status
  FROM cal LEFT JOIN health h USING (dt)
),
bronze AS (
  SELECT l.* FROM lines l JOIN health h USING (dt) WHERE h.bad_lines = 0
),
ok_lines AS (
  SELECT b.* FROM bronze b JOIN day_status s USING (dt) WHERE s.status = 'ok'
)
