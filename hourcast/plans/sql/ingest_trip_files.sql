-- The event table: every trip row's pickup time, zone text and pickup date.
SELECT tpep_pickup_datetime AS pickup_datetime,
       CAST(pu_location_id AS VARCHAR) AS pickup_location_id,
       CAST(tpep_pickup_datetime AS DATE) AS event_date
FROM trip_records
