-- Checks of the feature table against the events it counts.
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
cal AS (SELECT * FROM holiday_calendar WHERE region = 'US'),
holidays AS (SELECT DISTINCT primary_date AS d FROM cal),
windows AS (
    SELECT DISTINCT CAST(unnest(generate_series(
        CAST(primary_date - CAST(preholiday_days AS INTEGER) AS TIMESTAMP),
        CAST(primary_date + CAST(postholiday_days AS INTEGER) AS TIMESTAMP),
        INTERVAL 1 DAY)) AS DATE) AS d
    FROM cal
),
features AS (
    SELECT p.pickup_location_id,
           p.spine_hour,
           p.pickup_count,
           CAST(lag(p.pickup_count, 1) OVER w AS BIGINT) AS lag_1h,
           CAST(lag(p.pickup_count, 24) OVER w AS BIGINT) AS lag_24h,
           CAST(lag(p.pickup_count, 168) OVER w AS BIGINT) AS lag_168h,
           avg(p.pickup_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_mean_24h,
           avg(p.pickup_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll_mean_7d,
           CAST(hour(p.spine_hour) AS BIGINT) AS hour_of_day,
           CAST(dayofweek(p.spine_hour) + 1 AS BIGINT) AS day_of_week,
           CAST(month(p.spine_hour) AS BIGINT) AS month_of_year,
           CAST(CASE WHEN CAST(p.spine_hour AS DATE) IN (SELECT d FROM holidays) THEN 1 ELSE 0 END AS BIGINT) AS is_holiday,
           CAST(CASE WHEN CAST(p.spine_hour AS DATE) IN (SELECT d FROM windows)
                      AND CAST(p.spine_hour AS DATE) NOT IN (SELECT d FROM holidays) THEN 1 ELSE 0 END AS BIGINT) AS is_holiday_adjacent
    FROM panel p
    WINDOW w AS (PARTITION BY p.pickup_location_id ORDER BY p.spine_hour)
)
SELECT COUNT(DISTINCT pickup_location_id) AS zones,
       COUNT(DISTINCT spine_hour) AS hours,
       COUNT(*) AS panel_rows,
       CAST(SUM(pickup_count) AS BIGINT) AS panel_pickups,
       (SELECT COUNT(*) FROM events) AS range_events,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT pickup_location_id, spine_hour FROM features)) AS repeated_keys,
       COUNT(*) FILTER (WHERE is_holiday = 1 AND is_holiday_adjacent = 1) AS both_flags
FROM features
