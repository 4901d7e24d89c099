-- Thresholds 0.02 for the rejection rate and for every column's NULL rate.
WITH months AS (
    SELECT ingestion_month, count(*) AS rows FROM bronze_trips GROUP BY 1
), valid AS (
    SELECT ingestion_month, count(*) AS v FROM facts GROUP BY 1
), metrics AS (
    SELECT m.ingestion_month, 'reject_rate' AS metric,
           1 - CAST(coalesce(valid.v, 0) AS DOUBLE) / m.rows AS value, CAST(0.02 AS DOUBLE) AS threshold
    FROM months AS m LEFT JOIN valid USING (ingestion_month)
    UNION ALL
    SELECT ingestion_month, 'null_rate:' || column_name, null_rate, CAST(0.02 AS DOUBLE) FROM null_rates
)
SELECT ingestion_month, metric, value, threshold FROM metrics WHERE value > threshold
