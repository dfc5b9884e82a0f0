-- Trips per calendar month from the start of the history on.
SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS yr,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS mo,
       COUNT(*) AS trips
FROM trip_records
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-09-01 00:00:00'
GROUP BY 1, 2
