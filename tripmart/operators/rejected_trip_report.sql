SELECT * EXCLUDE (m0) REPLACE (timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime, timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime)
FROM (
    SELECT r.* EXCLUDE (m0),
           CASE
             WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
             WHEN NOT coalesce(tpep_pickup_datetime >= m0 AND tpep_pickup_datetime < m0 + INTERVAL 1 MONTH, false) THEN 'out_of_month'
             WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
             WHEN NOT coalesce(CAST(trip_distance AS FLOAT) > 0, false) THEN 'bad_distance'
             WHEN NOT coalesce(TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) > 0, false) THEN 'bad_total'
             WHEN NOT (floor(epoch(tpep_dropoff_datetime)) > floor(epoch(tpep_pickup_datetime))) THEN 'bad_duration'
           END AS reason,
           m0
    FROM (
        SELECT *, CAST(regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS m0
        FROM raw
    ) AS r
) AS flagged
WHERE reason IS NOT NULL
