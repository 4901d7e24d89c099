-- NaN is tested on the value's text, which column statistics cannot fold away.
SELECT ingestion_month, vendor_id,
       count(*) AS trips,
       count(*) FILTER (WHERE NOT is_nan AND trip_duration_minutes > 0
                        AND CAST(trip_distance AS DOUBLE) / (CAST(trip_duration_minutes AS DOUBLE) / 60.0) > 100) AS too_fast,
       count(*) FILTER (WHERE NOT is_nan AND CAST(trip_distance AS DOUBLE) > 500) AS too_far,
       count(*) FILTER (WHERE is_nan) AS nan_distance,
       max(CASE WHEN NOT is_nan AND trip_duration_minutes > 0
                THEN CAST(trip_distance AS DOUBLE) / (CAST(trip_duration_minutes AS DOUBLE) / 60.0) END) AS max_mph,
       CAST(count(*) FILTER (WHERE NOT is_nan AND trip_duration_minutes > 0
                             AND CAST(trip_distance AS DOUBLE) / (CAST(trip_duration_minutes AS DOUBLE) / 60.0) > 100)
            + count(*) FILTER (WHERE NOT is_nan AND CAST(trip_distance AS DOUBLE) > 500) AS DOUBLE) / count(*) AS anomaly_share
FROM (SELECT *, CAST(trip_distance AS VARCHAR) IN ('nan', '-nan') AS is_nan FROM facts) AS f
GROUP BY 1, 2
