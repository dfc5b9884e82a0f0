-- Every zone with an event in range paired with every hour.
WITH events AS (
    SELECT tpep_pickup_datetime AS pickup_datetime,
           CAST(pu_location_id AS VARCHAR) AS pickup_location_id
    FROM trip_records
    WHERE tpep_pickup_datetime >= TIMESTAMP '2023-09-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
      AND pu_location_id IS NOT NULL
),
counts AS (
    SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS spine_hour, COUNT(*) AS pickup_count
    FROM events
    GROUP BY pickup_location_id, date_trunc('hour', pickup_datetime)
),
hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-09-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS spine_hour
)
SELECT z.pickup_location_id, h.spine_hour FROM (SELECT DISTINCT pickup_location_id FROM counts) z CROSS JOIN hours h
