WITH monthly AS (
    SELECT ingestion_month, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
    FROM facts GROUP BY 1
)
SELECT m.ingestion_month, m.trips, m.revenue,
       p.trips AS prev_trips, p.revenue AS prev_revenue,
       CASE WHEN p.trips <> 0 THEN (CAST(m.trips AS DOUBLE) - p.trips) / p.trips END AS trip_growth,
       CASE WHEN p.revenue <> 0 THEN (CAST(m.revenue AS DOUBLE) - CAST(p.revenue AS DOUBLE)) / CAST(p.revenue AS DOUBLE) END AS revenue_growth
FROM monthly AS m
LEFT JOIN monthly AS p
  ON p.ingestion_month = strftime(CAST(m.ingestion_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
