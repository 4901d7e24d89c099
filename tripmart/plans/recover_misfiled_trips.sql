-- Raw trips picked up in another month than their file's, in a month bronze holds, that no file of that month has.
-- Bronze holds the files of 2023-11 to 2024-07 and, before those, the months of bronze_trips.
-- A whole row as one value compares NULL with NULL as equal.
WITH named AS (
    SELECT trip, source_file, strftime(trip.tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS file_month
    FROM (SELECT t AS trip, r.source_file
          FROM raw AS r, LATERAL (SELECT r.VendorID, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.passenger_count,
              r.trip_distance, r.RatecodeID, r.store_and_fwd_flag, r.PULocationID, r.DOLocationID, r.payment_type,
              r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.improvement_surcharge, r.total_amount,
              r.congestion_surcharge, r.airport_fee) AS t)
), older AS (
    SELECT b AS trip, b.ingestion_month
    FROM (SELECT * EXCLUDE (ingestion_timestamp, source_file)
                 REPLACE (timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
                          timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime)
          FROM bronze_trips WHERE ingestion_month < '2023-11') AS b
), held AS (
    SELECT pickup_month FROM named WHERE pickup_month = file_month UNION SELECT ingestion_month FROM older
)
SELECT unnest(trip), source_file, pickup_month AS ingestion_month
FROM named
WHERE pickup_month <> file_month
  AND pickup_month IN (SELECT pickup_month FROM held)
  AND trip NOT IN (SELECT trip FROM named WHERE pickup_month = file_month)
  AND struct_insert(trip, ingestion_month := pickup_month) NOT IN (SELECT trip FROM older)
