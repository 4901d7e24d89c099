SELECT pickup_location_id, trips, revenue, tips,
       CAST(revenue AS DOUBLE) / trips AS avg_total,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (
    SELECT pickup_location_id, count(*) AS trips,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
           CAST(sum(tip_amount) AS DECIMAL(20,2)) AS tips
    FROM facts GROUP BY 1
) AS agg
