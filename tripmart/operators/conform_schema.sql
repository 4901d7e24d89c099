-- Clocks are wall-clock values read as UTC instants.
SELECT * REPLACE (timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime, timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime) FROM raw
