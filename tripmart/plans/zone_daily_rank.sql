SELECT pickup_date, pickup_location_id, trips,
       CAST(rank() OVER (PARTITION BY pickup_date ORDER BY trips DESC) AS INTEGER) AS zone_rank,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY pickup_date) AS day_share
FROM (
    SELECT CAST(timezone('UTC', pickup_timestamp) AS DATE) AS pickup_date, pickup_location_id, count(*) AS trips
    FROM facts GROUP BY 1, 2
) AS daily
