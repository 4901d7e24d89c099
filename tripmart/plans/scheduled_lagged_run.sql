-- Run date 2024-06-15: target month 2024-03, through bronze and gold.
WITH r AS (SELECT * FROM raw WHERE source_file = 'trips_2024-03.parquet'),
k AS (
    SELECT * FROM r
    WHERE tpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
),
v AS (
    SELECT TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) AS t
    FROM k
    WHERE tpep_dropoff_datetime IS NOT NULL
      AND CAST(trip_distance AS FLOAT) > 0
      AND TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) > 0
      AND floor(epoch(tpep_dropoff_datetime)) > floor(epoch(tpep_pickup_datetime))
)
SELECT '2024-03' AS ingestion_month,
       (SELECT count(*) FROM r) AS raw_rows,
       (SELECT count(*) FROM k) AS bronze_rows,
       CASE WHEN (SELECT count(*) FROM k) > 0 THEN 'loaded' ELSE 'cleared' END AS outcome,
       (SELECT count(*) FROM v) AS fact_rows,
       (SELECT CAST(sum(t) AS DECIMAL(20,2)) FROM v) AS total_amount
