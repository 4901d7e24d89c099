SELECT ingestion_month,
       count(*) AS trips,
       quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST(trip_duration_minutes AS DOUBLE), 0.99) AS p99,
       max(CAST(trip_duration_minutes AS DOUBLE)) AS max_minutes
FROM facts
GROUP BY 1
