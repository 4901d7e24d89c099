SELECT * FROM bronze_trips WHERE ingestion_month BETWEEN '2023-07' AND '2023-09'
