SELECT pickup_date_id AS date_id,
       CAST(timezone('UTC', min(pickup_timestamp)) AS DATE) AS full_date,
       dayname(CAST(timezone('UTC', min(pickup_timestamp)) AS DATE)) AS day_name,
       dayofweek(CAST(timezone('UTC', min(pickup_timestamp)) AS DATE)) IN (0, 6) AS is_weekend,
       CAST(weekofyear(CAST(timezone('UTC', min(pickup_timestamp)) AS DATE)) AS INTEGER) AS week_of_year,
       count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE dropoff_date_id > pickup_date_id) AS dropoffs_next_day
FROM facts
GROUP BY 1
