WITH codes(payment_type_id, payment_type_desc) AS (
    VALUES (0, 'Flex Fare trip'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'),
           (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')
), agg AS (
    SELECT ingestion_month, payment_type_id, count(*) AS trips,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
    FROM facts GROUP BY ALL
)
SELECT a.ingestion_month, a.payment_type_id, c.payment_type_desc, a.trips,
       CAST(a.trips AS DOUBLE) / sum(a.trips) OVER (PARTITION BY a.ingestion_month) AS trip_share,
       a.revenue
FROM agg AS a LEFT JOIN codes AS c ON a.payment_type_id = c.payment_type_id
