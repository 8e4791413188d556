-- Files, pieces, superseded and in-flight arrivals per day.
, arr AS (
  SELECT delivery_id, file_name, arrived_at,
         CAST(try_strptime(regexp_extract(file_name, '^transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) AS dt,
         regexp_full_match(file_name, 'transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}(_part[0-9]+)?\.csv') AS counts,
         regexp_full_match(file_name, 'transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}_part[0-9]+\.csv') AS piece,
         file_name LIKE '%.tmp' AS in_flight
  FROM deliveries
  WHERE regexp_full_match(file_name, 'transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}(_part[0-9]+)?\.csv(\.tmp)?')
)
SELECT a.dt,
       count(*) FILTER (WHERE a.delivery_id IN (SELECT delivery_id FROM cur)) AS counting_files,
       count(*) FILTER (WHERE a.piece AND a.delivery_id IN (SELECT delivery_id FROM cur)) AS pieces,
       count(*) FILTER (WHERE a.counts AND a.delivery_id NOT IN (SELECT delivery_id FROM cur)) AS superseded,
       count(*) FILTER (WHERE a.in_flight) AS in_flight,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM arr a WHERE a.dt BETWEEN DATE ':start' AND DATE ':end'
GROUP BY a.dt
