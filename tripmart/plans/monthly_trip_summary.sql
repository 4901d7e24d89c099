-- NaN is tested on the value's text, which column statistics cannot fold away.
SELECT ingestion_month,
       count(*) AS trips,
       CAST(sum(passenger_count) AS BIGINT) AS passengers,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_total,
       avg(CAST(trip_distance AS DOUBLE)) FILTER (WHERE NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'))) AS avg_distance,
       avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration_minutes
FROM facts
GROUP BY 1
