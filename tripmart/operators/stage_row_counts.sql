WITH r AS (
    SELECT *,
           regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS file_month,
           CAST(regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS m0
    FROM raw
), flagged AS (
    SELECT file_month,
           coalesce(tpep_pickup_datetime >= m0 AND tpep_pickup_datetime < m0 + INTERVAL 1 MONTH, false) AS in_month,
           tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
             AND CAST(trip_distance AS FLOAT) > 0
             AND TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) > 0
             AND floor(epoch(tpep_dropoff_datetime)) > floor(epoch(tpep_pickup_datetime)) AS valid
    FROM r
)
SELECT file_month,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE in_month) AS in_month_rows,
       count(*) FILTER (WHERE in_month AND coalesce(valid, false)) AS valid_rows,
       count(*) - count(*) FILTER (WHERE in_month) AS strays,
       count(*) FILTER (WHERE in_month) - count(*) FILTER (WHERE in_month AND coalesce(valid, false)) AS invalid
FROM flagged
GROUP BY 1
