-- Trips per zone in range with borough and zone name.
WITH events AS (
    SELECT tpep_pickup_datetime AS pickup_datetime,
           CAST(pu_location_id AS VARCHAR) AS pickup_location_id
    FROM trip_records
    WHERE tpep_pickup_datetime >= TIMESTAMP '2023-09-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
      AND pu_location_id IS NOT NULL
)
SELECT e.pickup_location_id, e.trips, z.borough, z.zone_name
FROM (SELECT pickup_location_id, COUNT(*) AS trips FROM events GROUP BY pickup_location_id) e
LEFT JOIN taxi_zones z ON CAST(z.location_id AS VARCHAR) = e.pickup_location_id
