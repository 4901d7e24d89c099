-- NaN is tested on the value's text, which column statistics cannot fold away.
SELECT ingestion_month,
       count(*) AS trips,
       count(*) FILTER (WHERE is_airport) AS airport_trips,
       CAST(count(*) FILTER (WHERE is_airport) AS DOUBLE) / count(*) AS airport_share,
       CAST(coalesce(sum(total_amount) FILTER (WHERE is_airport), 0) AS DECIMAL(20,2)) AS airport_revenue,
       avg(CAST(trip_distance AS DOUBLE)) FILTER (WHERE is_airport AND NOT (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan'))) AS avg_airport_distance
FROM (
    SELECT *, coalesce(airport_fee > 0, false) OR coalesce(rate_code_id IN (2, 3), false) AS is_airport
    FROM facts
) AS f
GROUP BY 1
