WITH codes(vendor_id, vendor_name) AS (
    VALUES (1, 'Creative Mobile Technologies, LLC'), (2, 'Curb Mobility, LLC'),
           (6, 'Myle Technologies Inc'), (7, 'Helix')
), agg AS (
    SELECT ingestion_month, vendor_id, count(*) AS trips,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
    FROM facts GROUP BY ALL
)
SELECT a.ingestion_month, a.vendor_id, c.vendor_name, a.trips,
       CAST(a.trips AS DOUBLE) / sum(a.trips) OVER (PARTITION BY a.ingestion_month) AS trip_share,
       a.revenue,
       CAST(a.revenue AS DOUBLE) / sum(CAST(a.revenue AS DOUBLE)) OVER (PARTITION BY a.ingestion_month) AS revenue_share
FROM agg AS a LEFT JOIN codes AS c ON a.vendor_id = c.vendor_id
