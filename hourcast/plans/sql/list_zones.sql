-- Zones with events in range, numbered in text order.
WITH events AS (
    SELECT tpep_pickup_datetime AS pickup_datetime,
           CAST(pu_location_id AS VARCHAR) AS pickup_location_id
    FROM trip_records
    WHERE tpep_pickup_datetime >= TIMESTAMP '2023-09-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
      AND pu_location_id IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pickup_location_id) AS BIGINT) AS position, pickup_location_id
FROM (SELECT DISTINCT pickup_location_id FROM events)
