SELECT ingestion_month, pickup_location_id, dropoff_location_id, pair_rank, trips, revenue
FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY ingestion_month ORDER BY trips DESC) AS INTEGER) AS pair_rank
    FROM (
        SELECT ingestion_month, pickup_location_id, dropoff_location_id,
               count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
        FROM facts GROUP BY ALL
    ) AS flows
) AS ranked
WHERE pair_rank <= 10
