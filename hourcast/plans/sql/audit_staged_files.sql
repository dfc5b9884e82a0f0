-- Status of every expected monthly file in the staging listing.
WITH months AS (
    SELECT strftime(m, '%Y-%m') AS month
    FROM (SELECT unnest(generate_series(TIMESTAMP '2023-09-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)) AS m)
)
SELECT mo.month, s.path, CAST(s.size_bytes AS BIGINT) AS size_bytes,
       CASE WHEN s.path IS NULL THEN 'missing' WHEN s.size_bytes < 1000000 THEN 'too_small' ELSE 'ok' END AS status
FROM months mo
LEFT JOIN staged_files s ON s.path = 'store://demand-staging/trips/trips_' || mo.month || '.parquet'
