-- Every raw row of both layouts, conformed to the 19 typed trip columns plus
-- source_file; the older layout lacks congestion_surcharge.
SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
       TRY_CAST(passenger_count AS DOUBLE) AS passenger_count,
       TRY_CAST(trip_distance AS DOUBLE) AS trip_distance,
       TRY_CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       store_and_fwd_flag,
       TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
       TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
       TRY_CAST(payment_type AS INTEGER) AS payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge,
       Airport_fee AS airport_fee,
       source_file
FROM trip_records
UNION ALL
SELECT TRY_CAST(VendorID AS INTEGER), CAST(tpep_pickup_datetime AS TIMESTAMP),
       CAST(tpep_dropoff_datetime AS TIMESTAMP), TRY_CAST(passenger_count AS DOUBLE),
       TRY_CAST(trip_distance AS DOUBLE), TRY_CAST(RatecodeID AS DOUBLE), store_and_fwd_flag,
       TRY_CAST(PULocationID AS INTEGER), TRY_CAST(DOLocationID AS INTEGER), TRY_CAST(payment_type AS INTEGER),
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       CAST(NULL AS DOUBLE), airport_fee, source_file
FROM trip_records_v1
