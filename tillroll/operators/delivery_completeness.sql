-- Lines and revenue of each publishable day at its first ok instant against now (brute force over instants).
, arr AS (SELECT * FROM named WHERE dt BETWEEN DATE ':start' AND DATE ':end'),
inst AS (SELECT DISTINCT dt, arrived_at AS t FROM arr),
in_force AS (
  SELECT i.dt, i.t, a.delivery_id FROM inst i JOIN arr a ON a.dt = i.dt AND a.arrived_at <= i.t
  QUALIFY row_number() OVER (PARTITION BY i.dt, i.t, a.file_name ORDER BY a.arrived_at DESC, a.delivery_id DESC) = 1
),
all_lines AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(r.amount_eur, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(r.amount_eur AS DECIMAL(38,16)) END AS amt,
         (r.amount_eur IS NOT NULL AND NOT coalesce(regexp_full_match(r.amount_eur, '-?[0-9]+(\.[0-9]+)?')
              AND TRY_CAST(r.amount_eur AS DECIMAL(38,16)) IS NOT NULL, false))
         OR (r.ts IS NOT NULL AND NOT coalesce(regexp_full_match(r.ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              AND TRY_CAST(r.ts AS TIMESTAMP) IS NOT NULL, false)) AS bad
  FROM delivery_rows r WHERE r.delivery_id IN (SELECT delivery_id FROM arr)
),
per_del AS (SELECT delivery_id, count(*) AS n, count(*) FILTER (WHERE bad) AS nbad, sum(amt) AS s FROM all_lines GROUP BY 1),
state AS (
  SELECT f.dt, f.t, sum(coalesce(p.n, 0)) AS n, sum(coalesce(p.nbad, 0)) AS nbad, coalesce(sum(p.s), 0) AS s
  FROM in_force f LEFT JOIN per_del p USING (delivery_id) GROUP BY f.dt, f.t
),
state_status AS (
  SELECT dt, t, CASE WHEN nbad > 0 THEN 'malformed' WHEN n < 10 THEN 'too_few_rows'
                     WHEN s < 0.01 THEN 'low_revenue' ELSE 'ok' END AS status
  FROM state
)
, ready AS (SELECT dt, min(t) AS t FROM state_status WHERE status = 'ok' GROUP BY dt),
first_set AS (SELECT f.dt, f.delivery_id FROM in_force f JOIN ready r ON f.dt = r.dt AND f.t = r.t),
final_set AS (SELECT c.dt, c.delivery_id FROM cur c WHERE c.dt IN (SELECT dt FROM ready)),
pos AS (
  SELECT delivery_id, amt, regexp_full_match(amount_eur, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(amount_eur AS DOUBLE) > 0 AS p
  FROM all_lines
),
f AS (SELECT s.dt, count(*) AS n, sum(CASE WHEN p THEN amt END) AS r FROM first_set s JOIN pos USING (delivery_id) GROUP BY 1),
l AS (SELECT s.dt, count(*) AS n, sum(CASE WHEN p THEN amt END) AS r FROM final_set s JOIN pos USING (delivery_id) GROUP BY 1)
SELECT r.dt, r.t AS ready_at, coalesce(f.n, 0) AS first_lines, coalesce(l.n, 0) AS final_lines,
       CASE WHEN coalesce(l.n, 0) = 0 THEN NULL ELSE CAST(coalesce(f.n, 0) AS DOUBLE) / l.n END AS line_share,
       CAST(coalesce(f.r, 0) AS DOUBLE) AS first_revenue, CAST(coalesce(l.r, 0) AS DOUBLE) AS final_revenue,
       r.dt IN (SELECT dt FROM day_status WHERE status = 'ok') AS ok_now
FROM ready r LEFT JOIN f USING (dt) LEFT JOIN l USING (dt)
