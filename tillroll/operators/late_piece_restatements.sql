-- Days that became publishable and then received more files (brute force over instants).
, arr AS (SELECT * FROM named WHERE dt BETWEEN DATE ':start' AND DATE ':end'),
inst AS (SELECT DISTINCT dt, arrived_at AS t FROM arr),
in_force AS (
  SELECT i.dt, i.t, a.delivery_id FROM inst i JOIN arr a ON a.dt = i.dt AND a.arrived_at <= i.t
  QUALIFY row_number() OVER (PARTITION BY i.dt, i.t, a.file_name ORDER BY a.arrived_at DESC, a.delivery_id DESC) = 1
),
all_lines AS (
  SELECT r.delivery_id,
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
ready AS (
  SELECT dt, min(t) AS ready_at FROM state WHERE nbad = 0 AND n >= 10 AND s >= 0.01 GROUP BY dt
)
SELECT r.dt, r.ready_at, count(*) AS later_arrivals, max(a.arrived_at) AS last_arrival
FROM ready r JOIN arr a ON a.dt = r.dt AND a.arrived_at > r.ready_at
GROUP BY r.dt, r.ready_at
