-- Running count over every pickup (+1), dropoff (-1) and midnight of a pickup date (0).
WITH changes AS (
    SELECT pickup_timestamp AS moment, 1 AS change FROM facts
    UNION ALL SELECT dropoff_timestamp, -1 FROM facts
    UNION ALL SELECT DISTINCT date_trunc('day', pickup_timestamp), 0 FROM facts
), counts AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS trips FROM changes GROUP BY moment
), ranked AS (
    SELECT CAST(moment AS DATE) AS pickup_date, trips, moment,
           row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY trips DESC, moment) AS place
    FROM counts
)
SELECT pickup_date, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_at
FROM ranked
WHERE place = 1 AND pickup_date IN (SELECT CAST(pickup_timestamp AS DATE) FROM facts)
