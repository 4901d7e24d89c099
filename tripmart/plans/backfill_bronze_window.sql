-- Window 2023-11 to 2024-07 of raw files: rows per file and rows kept by the month filter.
WITH months(ingestion_month) AS (
    SELECT strftime(m, '%Y-%m') FROM range(TIMESTAMP '2023-11-01', TIMESTAMP '2024-08-01', INTERVAL 1 MONTH) AS t(m)
), counts AS (
    SELECT regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS ingestion_month,
           count(*) AS raw_rows,
           count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m')
                                  = regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1)) AS bronze_rows
    FROM raw GROUP BY 1
)
SELECT m.ingestion_month, coalesce(c.raw_rows, 0) AS raw_rows, coalesce(c.bronze_rows, 0) AS bronze_rows,
       CASE WHEN coalesce(c.bronze_rows, 0) > 0 THEN 'loaded' ELSE 'cleared' END AS outcome
FROM months AS m LEFT JOIN counts AS c USING (ingestion_month)
