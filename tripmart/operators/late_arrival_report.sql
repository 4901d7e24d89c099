SELECT file_month, pickup_month, count(*) AS rows,
       CAST(floor((epoch(CAST(file_month || '-01' AS TIMESTAMP)) - epoch(max(tpep_pickup_datetime))) / 86400) AS INTEGER) AS days_early
FROM (
    SELECT regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS file_month,
           strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           tpep_pickup_datetime
    FROM raw
) AS r
WHERE pickup_month IS NULL OR pickup_month <> file_month
GROUP BY 1, 2
