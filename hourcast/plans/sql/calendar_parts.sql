-- Hour of day, day of week (1 = Sunday) and month of each hour.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-09-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS spine_hour
)
SELECT p.spine_hour,
           CAST(hour(p.spine_hour) AS BIGINT) AS hour_of_day,
           CAST(dayofweek(p.spine_hour) + 1 AS BIGINT) AS day_of_week,
           CAST(month(p.spine_hour) AS BIGINT) AS month_of_year
FROM hours p
