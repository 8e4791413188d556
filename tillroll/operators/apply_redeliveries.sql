-- Counting file names that arrived more than once, with the arrival in force.
SELECT n.file_name, n.dt, c.delivery_id AS current_delivery_id, c.arrived_at AS current_arrived_at,
       count(*) - 1 AS replaced
FROM named n JOIN cur c USING (file_name)
WHERE n.dt BETWEEN DATE ':start' AND DATE ':end'
GROUP BY n.file_name, n.dt, c.delivery_id, c.arrived_at
HAVING count(*) > 1
