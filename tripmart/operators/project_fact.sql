-- Fact columns of every bronze row (no filter), written with DuckDB's casts:
-- money goes through its shortest decimal text so 1.005 rounds to 1.01, and
-- counts are truncated before the cast so 1.9 gives 1.
SELECT
    TRY_CAST(VendorID AS INTEGER) AS vendor_id,
    CAST(year(p) * 10000 + month(p) * 100 + day(p) AS INTEGER) AS pickup_date_id,
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS dropoff_date_id,
    TRY_CAST(PULocationID AS INTEGER) AS pickup_location_id,
    TRY_CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    TRY_CAST(payment_type AS INTEGER) AS payment_type_id,
    TRY_CAST(trunc(RatecodeID) AS INTEGER) AS rate_code_id,
    store_and_fwd_flag,
    tpep_pickup_datetime AS pickup_timestamp,
    tpep_dropoff_datetime AS dropoff_timestamp,
    CAST((floor(epoch(d)) - floor(epoch(p))) / 60.0 AS FLOAT) AS trip_duration_minutes,
    TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
    CAST(trip_distance AS FLOAT) AS trip_distance,
    TRY_CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(10,2)) AS fare_amount,
    TRY_CAST(CAST(extra AS VARCHAR) AS DECIMAL(10,2)) AS extra,
    TRY_CAST(CAST(mta_tax AS VARCHAR) AS DECIMAL(10,2)) AS mta_tax,
    TRY_CAST(CAST(tip_amount AS VARCHAR) AS DECIMAL(10,2)) AS tip_amount,
    TRY_CAST(CAST(tolls_amount AS VARCHAR) AS DECIMAL(10,2)) AS tolls_amount,
    TRY_CAST(CAST(improvement_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS improvement_surcharge,
    TRY_CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(10,2)) AS congestion_surcharge,
    TRY_CAST(CAST(airport_fee AS VARCHAR) AS DECIMAL(10,2)) AS airport_fee,
    TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
    ingestion_month
FROM (
    SELECT *,
           timezone('UTC', tpep_pickup_datetime) AS p,
           timezone('UTC', tpep_dropoff_datetime) AS d
    FROM bronze_trips
) AS b
