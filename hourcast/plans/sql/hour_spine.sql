-- Every hour of the configured range.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-09-01 00:00:00', TIMESTAMP '2024-03-31 23:00:00', INTERVAL 1 HOUR)) AS spine_hour
)
SELECT spine_hour FROM hours
