SELECT payment_type_id,
       count(*) AS trips,
       count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       CAST(count(*) FILTER (WHERE tip_amount > 0) AS DOUBLE) / count(*) AS tipped_share,
       avg(CAST(tip_amount AS DOUBLE) / CAST(fare_amount AS DOUBLE) * 100)
           FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL) AS avg_tip_pct,
       CAST(sum(tip_amount) AS DECIMAL(20,2)) AS total_tips
FROM facts
GROUP BY 1
