SELECT CAST(dayofweek(timezone('UTC', pickup_timestamp)) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', pickup_timestamp)) AS INTEGER) AS hour,
       count(*) AS trips,
       avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration_minutes,
       CAST(avg(total_amount) AS DOUBLE) AS avg_total
FROM facts
GROUP BY 1, 2
