SELECT ingestion_month, passenger_count, trips,
       CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY ingestion_month) AS share
FROM (SELECT ingestion_month, passenger_count, count(*) AS trips FROM facts GROUP BY 1, 2) AS agg
