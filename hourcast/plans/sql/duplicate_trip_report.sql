-- Per source file: rows, distinct rows and exact repeats.
WITH copies AS (
    SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, total_amount, congestion_surcharge, airport_fee, source_file, COUNT(*) AS n
    FROM trip_records
    GROUP BY vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, total_amount, congestion_surcharge, airport_fee, source_file
)
SELECT source_file,
       CAST(SUM(n) AS BIGINT) AS total_rows,
       COUNT(*) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows
FROM copies
GROUP BY source_file
