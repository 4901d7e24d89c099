SELECT ingestion_month, pickup_location_id, dropoff_location_id,
       count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration_minutes
FROM facts
GROUP BY ALL
