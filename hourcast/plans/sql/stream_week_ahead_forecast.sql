-- The week after the history: the mean of the counts 1, 2, 3 and more weeks earlier, each week back weighing 0.8 times the one after it.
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
),
zones AS (SELECT DISTINCT pickup_location_id FROM counts),
panel AS (
    SELECT z.pickup_location_id, h.spine_hour, CAST(COALESCE(c.pickup_count, 0) AS BIGINT) AS pickup_count
    FROM zones z
    CROSS JOIN hours h
    LEFT JOIN counts c ON c.pickup_location_id = z.pickup_location_id AND c.spine_hour = h.spine_hour
),
ahead AS (
    SELECT pickup_location_id, spine_hour + k * INTERVAL 168 HOUR AS spine_hour, pickup_count, pow(0.8, k) AS weight
    FROM panel CROSS JOIN (SELECT unnest(generate_series(1, 31)) AS k)
)
SELECT pickup_location_id, spine_hour, SUM(pickup_count * weight) / SUM(weight) AS forecast
FROM ahead
WHERE spine_hour >= TIMESTAMP '2024-04-01 00:00:00' AND spine_hour < TIMESTAMP '2024-04-08 00:00:00'
GROUP BY pickup_location_id, spine_hour
