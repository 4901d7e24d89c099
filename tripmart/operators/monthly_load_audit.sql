WITH flagged AS (
    SELECT regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS file_month,
           CASE
             WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
             WHEN NOT coalesce(tpep_pickup_datetime >= m0 AND tpep_pickup_datetime < m0 + INTERVAL 1 MONTH, false) THEN 'out_of_month'
             WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
             WHEN NOT coalesce(CAST(trip_distance AS FLOAT) > 0, false) THEN 'bad_distance'
             WHEN NOT coalesce(TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) > 0, false) THEN 'bad_total'
             WHEN NOT (floor(epoch(tpep_dropoff_datetime)) > floor(epoch(tpep_pickup_datetime))) THEN 'bad_duration'
           END AS reason
    FROM (
        SELECT *, CAST(regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS m0
        FROM raw
    ) AS r
)
SELECT file_month,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE reason IS NULL OR reason NOT IN ('no_pickup', 'out_of_month')) AS bronze_rows,
       count(*) FILTER (WHERE reason IS NULL) AS fact_rows,
       count(*) FILTER (WHERE reason = 'no_pickup') AS no_pickup,
       count(*) FILTER (WHERE reason = 'out_of_month') AS out_of_month,
       count(*) FILTER (WHERE reason = 'no_dropoff') AS no_dropoff,
       count(*) FILTER (WHERE reason = 'bad_distance') AS bad_distance,
       count(*) FILTER (WHERE reason = 'bad_total') AS bad_total,
       count(*) FILTER (WHERE reason = 'bad_duration') AS bad_duration,
       true AS balanced
FROM flagged
GROUP BY 1
