SELECT * EXCLUDE (month_start) REPLACE (timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime, timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime)
FROM (
    SELECT *, regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS ingestion_month,
           CAST(regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS month_start
    FROM raw
) AS r
WHERE tpep_pickup_datetime >= month_start AND tpep_pickup_datetime < month_start + INTERVAL 1 MONTH
