-- NaN is tested on the value's text, which column statistics cannot fold away.
SELECT pickup_location_id,
       count(*) AS trips,
       CAST(sum(fare_amount) AS DECIMAL(20,2)) AS fare,
       sum(CAST(trip_distance AS DOUBLE)) AS miles,
       CAST(sum(fare_amount) AS DOUBLE) / sum(CAST(trip_distance AS DOUBLE)) AS fare_per_mile
FROM facts
WHERE trip_distance > 0 AND NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')) AND fare_amount > 0
GROUP BY 1
