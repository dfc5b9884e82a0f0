-- Trip rows per source file and reason: kept, null_zone or out_of_range.
SELECT source_file, reason, COUNT(*) AS "rows"
FROM (
    SELECT source_file,
           CASE WHEN pu_location_id IS NULL THEN 'null_zone'
                WHEN tpep_pickup_datetime < TIMESTAMP '2023-09-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2024-04-01 00:00:00' THEN 'out_of_range'
                ELSE 'kept' END AS reason
    FROM trip_records
)
GROUP BY source_file, reason
