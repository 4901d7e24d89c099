WITH daily AS (
    SELECT CAST(timezone('UTC', pickup_timestamp) AS DATE) AS pickup_date, count(*) AS trips
    FROM facts GROUP BY 1
)
SELECT d.pickup_date, d.trips,
       (SELECT sum(w.trips) FROM daily AS w
         WHERE w.pickup_date BETWEEN d.pickup_date - INTERVAL 6 DAY AND d.pickup_date)::BIGINT AS trips_7d,
       (SELECT sum(w.trips) FROM daily AS w
         WHERE w.pickup_date BETWEEN d.pickup_date - INTERVAL 6 DAY AND d.pickup_date) / 7.0 AS avg_7d
FROM daily AS d
