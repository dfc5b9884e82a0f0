-- Zones kept and dropped by the first-month floor of 7400.
WITH month_counts AS (
    SELECT CAST(pu_location_id AS VARCHAR) AS pickup_location_id, COUNT(*) AS month_trips
    FROM trip_records
    WHERE tpep_pickup_datetime >= TIMESTAMP '2023-09-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2023-10-01 00:00:00'
      AND pu_location_id IS NOT NULL
    GROUP BY 1
)
SELECT COUNT(*) FILTER (WHERE month_trips >= 7400) AS zones_kept,
       COUNT(*) FILTER (WHERE month_trips < 7400) AS zones_dropped
FROM month_counts
