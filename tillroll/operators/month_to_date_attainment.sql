-- Month-to-date category revenue on each passing day against the earned target.
, g AS (
  SELECT dt, category, sum(amount_exact) AS r FROM ok_lines WHERE amount_eur > 0 GROUP BY dt, category
),
okd AS (SELECT dt FROM day_status WHERE status = 'ok'),
grid AS (
  SELECT okd.dt, t.category, t.target_revenue_eur FROM okd, category_targets t
)
SELECT grid.dt, grid.category,
       CAST(coalesce((SELECT sum(g.r) FROM g WHERE g.category = grid.category
                       AND g.dt BETWEEN date_trunc('month', grid.dt) AND grid.dt), 0) AS DOUBLE) AS mtd_revenue,
       CAST((SELECT count(*) FROM okd o WHERE o.dt BETWEEN date_trunc('month', grid.dt) AND grid.dt) AS INTEGER)
         AS ok_days_mtd,
       grid.target_revenue_eur * (SELECT count(*) FROM okd o WHERE o.dt BETWEEN date_trunc('month', grid.dt) AND grid.dt)
         AS mtd_target,
       CASE WHEN grid.target_revenue_eur = 0 THEN NULL
            ELSE CAST(coalesce((SELECT sum(g.r) FROM g WHERE g.category = grid.category
                       AND g.dt BETWEEN date_trunc('month', grid.dt) AND grid.dt), 0) AS DOUBLE)
                 / (grid.target_revenue_eur * (SELECT count(*) FROM okd o
                       WHERE o.dt BETWEEN date_trunc('month', grid.dt) AND grid.dt)) END AS attainment
FROM grid
