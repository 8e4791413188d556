-- Every counting arrival with its hours after the day closed.
SELECT n.delivery_id, n.file_name, n.dt, n.arrived_at,
       date_diff('microsecond', CAST(n.dt + INTERVAL 1 DAY AS TIMESTAMP), n.arrived_at) / 3600000000.0 AS hours_late,
       n.delivery_id NOT IN (SELECT delivery_id FROM cur) AS superseded
FROM named n WHERE n.dt BETWEEN DATE ':start' AND DATE ':end'
