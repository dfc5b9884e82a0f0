-- Dense series with the count 1, 24 and 168 hours earlier.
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
)
SELECT p.pickup_location_id, p.spine_hour, p.pickup_count,
           CAST(lag(p.pickup_count, 1) OVER w AS BIGINT) AS lag_1h,
           CAST(lag(p.pickup_count, 24) OVER w AS BIGINT) AS lag_24h,
           CAST(lag(p.pickup_count, 168) OVER w AS BIGINT) AS lag_168h
FROM panel p
WINDOW w AS (PARTITION BY p.pickup_location_id ORDER BY p.spine_hour)
