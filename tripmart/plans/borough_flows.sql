WITH boroughs AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id, min(Borough) AS borough
    FROM zone_lookup WHERE LocationID IS NOT NULL GROUP BY 1
)
SELECT pb.borough AS pickup_borough, db.borough AS dropoff_borough,
       count(*) AS trips, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS revenue
FROM facts AS f
LEFT JOIN boroughs AS pb ON f.pickup_location_id = pb.location_id
LEFT JOIN boroughs AS db ON f.dropoff_location_id = db.location_id
GROUP BY 1, 2
