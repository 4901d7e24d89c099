-- Window 2023-05 to 2023-12 of bronze_trips: bronze rows, facts and their total per month.
WITH months(ingestion_month) AS (
    SELECT strftime(m, '%Y-%m') FROM range(TIMESTAMP '2023-05-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) AS t(m)
), b AS (
    SELECT ingestion_month, count(*) AS bronze_rows FROM bronze_trips GROUP BY 1
), f AS (
    SELECT ingestion_month, count(*) AS fact_rows, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
    FROM facts GROUP BY 1
)
SELECT m.ingestion_month, coalesce(b.bronze_rows, 0) AS bronze_rows, coalesce(f.fact_rows, 0) AS fact_rows,
       f.total_amount, coalesce(b.bronze_rows, 0) = 0 AS skipped
FROM months AS m LEFT JOIN b USING (ingestion_month) LEFT JOIN f USING (ingestion_month)
