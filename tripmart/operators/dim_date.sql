-- One calendar row per distinct observed pickup or dropoff date of bronze_trips.
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
       d AS full_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name,
       CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       dayname(d) AS day_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (
    SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS d
    FROM (SELECT tpep_pickup_datetime AS ts FROM bronze_trips
          UNION ALL SELECT tpep_dropoff_datetime FROM bronze_trips) AS clocks
    WHERE ts IS NOT NULL
) AS dates
