-- NaN is tested on the value's text, which column statistics cannot fold away.
SELECT ingestion_month,
       dayofweek(timezone('UTC', pickup_timestamp)) IN (0, 6) AS is_weekend,
       count(*) AS trips,
       CAST(avg(total_amount) AS DOUBLE) AS avg_total,
       avg(CAST(trip_distance AS DOUBLE)) FILTER (WHERE NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'))) AS avg_distance,
       avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration_minutes
FROM facts
GROUP BY 1, 2
