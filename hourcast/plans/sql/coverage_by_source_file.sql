-- Trips per source file and pickup month, flagging the file's own month.
WITH t AS (
    SELECT source_file,
           CAST(year(tpep_pickup_datetime) AS BIGINT) AS yr,
           CAST(month(tpep_pickup_datetime) AS BIGINT) AS mo
    FROM trip_records
)
SELECT source_file, yr, mo, COUNT(*) AS trips,
       COALESCE(regexp_extract(source_file, 'trips_(\d{4}-\d{2})', 1) = printf('%04d-%02d', yr, mo), false) AS in_file_month
FROM t
GROUP BY source_file, yr, mo
