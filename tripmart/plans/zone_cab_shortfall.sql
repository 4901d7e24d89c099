-- The largest excess of pickups over dropoffs since midnight, per zone and date.
WITH events AS (
    SELECT pickup_location_id AS location_id, pickup_timestamp AS moment, 1 AS pickup FROM facts
    UNION ALL SELECT dropoff_location_id, dropoff_timestamp, 0 FROM facts
), excess AS (
    SELECT location_id, CAST(moment AS DATE) AS event_date, sum(pickup) AS pickups, count(*) - sum(pickup) AS dropoffs,
           sum(sum(2 * pickup - 1)) OVER (PARTITION BY location_id, CAST(moment AS DATE) ORDER BY moment) AS missing
    FROM events WHERE location_id IS NOT NULL GROUP BY location_id, moment
)
SELECT location_id, event_date, CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(dropoffs) AS BIGINT) AS dropoffs,
       CAST(greatest(max(missing), 0) AS BIGINT) AS cabs_needed
FROM excess GROUP BY location_id, event_date
