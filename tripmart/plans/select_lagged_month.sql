-- Run date 2024-02-10: three months before February 2024 is November 2023.
SELECT * FROM bronze_trips WHERE ingestion_month = '2023-11'
