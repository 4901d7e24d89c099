WITH files AS (
    SELECT file_month AS month,
           count(*) FILTER (WHERE tpep_pickup_datetime >= m0 AND tpep_pickup_datetime < m0 + INTERVAL 1 MONTH) AS in_month_rows
    FROM (
        SELECT *, regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) AS file_month,
               CAST(regexp_extract(source_file, '^trips_([0-9]{4}-[0-9]{2})\.parquet$', 1) || '-01' AS TIMESTAMP) AS m0
        FROM raw
    ) AS r
    GROUP BY 1
), stored AS (
    SELECT ingestion_month AS month, count(*) AS bronze_rows FROM bronze_trips GROUP BY 1
)
SELECT coalesce(f.month, s.month) AS month,
       coalesce(f.in_month_rows, 0) AS in_month_rows,
       coalesce(s.bronze_rows, 0) AS bronze_rows,
       CASE
         WHEN f.month IS NULL THEN 'bronze_only'
         WHEN coalesce(f.in_month_rows, 0) = 0 AND coalesce(s.bronze_rows, 0) = 0 THEN 'empty'
         WHEN coalesce(s.bronze_rows, 0) = 0 THEN 'new'
         WHEN f.in_month_rows = s.bronze_rows THEN 'same'
         ELSE 'changed'
       END AS status
FROM files AS f FULL OUTER JOIN stored AS s ON f.month = s.month
