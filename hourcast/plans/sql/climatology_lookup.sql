-- Profile values for each request's zone, month, weekday and hour.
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
grouped AS (
    SELECT pickup_location_id AS zone,
           CAST(month(spine_hour) AS BIGINT) AS month_num,
           dayname(spine_hour) AS weekday,
           CAST(hour(spine_hour) AS BIGINT) AS hour_of_day,
           pickup_count
    FROM panel
),
ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY zone, month_num, weekday, hour_of_day ORDER BY pickup_count) AS rn,
           COUNT(*) OVER (PARTITION BY zone, month_num, weekday, hour_of_day) AS n
    FROM grouped
),
profile AS (
    SELECT zone, month_num, weekday, hour_of_day,
           AVG(pickup_count) AS avg_pickups,
           CAST(MAX(CASE WHEN rn = (n + 1) // 2 THEN pickup_count END) AS BIGINT) AS median_pickups,
           COUNT(*) AS n_obs
    FROM ranked
    GROUP BY zone, month_num, weekday, hour_of_day
),
requests AS (
    SELECT request_id, pickup_location_id AS zone,
           CAST(month(request_date) AS BIGINT) AS month_num,
           dayname(request_date) AS weekday,
           CAST(hour_of_day AS BIGINT) AS hour_of_day
    FROM lookup_requests
    WHERE pickup_location_id IS NOT NULL
)
SELECT r.request_id, p.avg_pickups, p.median_pickups, p.n_obs
FROM requests r
JOIN profile p ON p.zone = r.zone AND p.month_num = r.month_num AND p.weekday = r.weekday AND p.hour_of_day = r.hour_of_day
