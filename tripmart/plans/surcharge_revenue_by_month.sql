SELECT ingestion_month,
       count(*) AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS congestion_trips,
       CAST(coalesce(sum(congestion_surcharge), 0) AS DECIMAL(20,2)) AS congestion,
       CAST(coalesce(sum(airport_fee), 0) AS DECIMAL(20,2)) AS airport_fees,
       CAST(coalesce(sum(improvement_surcharge), 0) AS DECIMAL(20,2)) AS improvement,
       CAST(coalesce(sum(mta_tax), 0) AS DECIMAL(20,2)) AS mta_tax,
       CAST(coalesce(sum(tolls_amount), 0) AS DECIMAL(20,2)) AS tolls,
       CAST(coalesce(sum(extra), 0) AS DECIMAL(20,2)) AS extra
FROM facts
GROUP BY 1
