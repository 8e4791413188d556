-- Changes to a day's status or publishable revenue after it first became publishable (brute force).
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
per_del AS (
  SELECT delivery_id, count(*) AS n, count(*) FILTER (WHERE bad) AS nbad, sum(amt) AS s,
         sum(CASE WHEN regexp_full_match(amount_eur, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(amount_eur AS DOUBLE) > 0 THEN amt END) AS pr
  FROM all_lines GROUP BY 1
),
state AS (
  SELECT f.dt, f.t, sum(coalesce(p.n, 0)) AS n, sum(coalesce(p.nbad, 0)) AS nbad, coalesce(sum(p.s), 0) AS s,
         coalesce(sum(p.pr), 0) AS pr
  FROM in_force f LEFT JOIN per_del p USING (delivery_id) GROUP BY f.dt, f.t
),
state_status AS (
  SELECT dt, t, pr, CASE WHEN nbad > 0 THEN 'malformed' WHEN n < 10 THEN 'too_few_rows'
                     WHEN s < 0.01 THEN 'low_revenue' ELSE 'ok' END AS status
  FROM state
)
, ready AS (SELECT dt, min(t) AS t FROM state_status WHERE status = 'ok' GROUP BY dt),
seq AS (
  SELECT dt, t, status, CASE WHEN status = 'ok' THEN pr END AS rev,
         lag(status) OVER (PARTITION BY dt ORDER BY t) AS prev_status,
         lag(CASE WHEN status = 'ok' THEN pr END) OVER (PARTITION BY dt ORDER BY t) AS prev_rev
  FROM state_status
)
SELECT s.dt, s.t AS changed_at, s.status, CAST(s.prev_rev AS DOUBLE) AS previous_revenue,
       CAST(s.rev AS DOUBLE) AS revenue, CAST(s.rev - s.prev_rev AS DOUBLE) AS change
FROM seq s JOIN ready r ON s.dt = r.dt AND s.t > r.t
WHERE s.status <> s.prev_status OR s.rev IS DISTINCT FROM s.prev_rev
