-- Lags and rolling means with the days of a failed feed replaced by the same weekday before.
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
daily AS (SELECT CAST(spine_hour AS DATE) AS day, SUM(pickup_count) AS pickups FROM panel GROUP BY 1),
usual AS (SELECT dayofweek(day) AS weekday, median(pickups) AS pickups FROM daily GROUP BY 1),
days AS (
    SELECT d.day, d.pickups < u.pickups / 4 AS is_outage
    FROM daily d JOIN usual u ON dayofweek(d.day) = u.weekday
),
stand_ins AS (
    SELECT a.day, MAX(b.day) AS stand_in
    FROM days a JOIN days b ON b.day < a.day AND dayofweek(b.day) = dayofweek(a.day) AND NOT b.is_outage
    WHERE a.is_outage
    GROUP BY a.day
),
known AS (
    SELECT p.pickup_location_id, p.spine_hour, p.pickup_count, d.is_outage,
           CASE WHEN d.is_outage THEN q.pickup_count ELSE p.pickup_count END AS known_count
    FROM panel p
    JOIN days d ON d.day = CAST(p.spine_hour AS DATE)
    LEFT JOIN stand_ins s ON s.day = d.day
    LEFT JOIN panel q ON q.pickup_location_id = p.pickup_location_id
        AND q.spine_hour = p.spine_hour - (s.day - s.stand_in) * INTERVAL 1 DAY
)
SELECT pickup_location_id, spine_hour, pickup_count, is_outage,
       CAST(lag(known_count, 1) OVER w AS BIGINT) AS lag_1h,
       CAST(lag(known_count, 24) OVER w AS BIGINT) AS lag_24h,
       CAST(lag(known_count, 168) OVER w AS BIGINT) AS lag_168h,
       avg(known_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_mean_24h,
       avg(known_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll_mean_7d
FROM known
WINDOW w AS (PARTITION BY pickup_location_id ORDER BY spine_hour)
