-- Per role and fact key: facts carrying it and rows of the role's dimension with it.
WITH dim_vendor(k) AS (VALUES (1), (2), (6), (7)),
dim_payment(k) AS (VALUES (0), (1), (2), (3), (4), (5), (6)),
dim_rate(k) AS (VALUES (1), (2), (3), (4), (5), (6), (99)),
dim_loc AS (SELECT CAST(LocationID AS BIGINT) AS k FROM zone_lookup WHERE LocationID IS NOT NULL),
dim_day AS (
    SELECT DISTINCT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS k
    FROM (SELECT CAST(timezone('UTC', ts) AS DATE) AS d
          FROM (SELECT tpep_pickup_datetime AS ts FROM bronze_trips
                UNION ALL SELECT tpep_dropoff_datetime FROM bronze_trips) AS c
          WHERE ts IS NOT NULL) AS x
),
dims AS (
    SELECT 'vendor' AS role, k, count(*) AS dim_rows FROM dim_vendor GROUP BY ALL
    UNION ALL SELECT 'payment_type', k, count(*) FROM dim_payment GROUP BY ALL
    UNION ALL SELECT 'rate_code', k, count(*) FROM dim_rate GROUP BY ALL
    UNION ALL SELECT 'pickup_location', k, count(*) FROM dim_loc GROUP BY ALL
    UNION ALL SELECT 'dropoff_location', k, count(*) FROM dim_loc GROUP BY ALL
    UNION ALL SELECT 'pickup_date', k, count(*) FROM dim_day GROUP BY ALL
    UNION ALL SELECT 'dropoff_date', k, count(*) FROM dim_day GROUP BY ALL
),
keys AS (
    SELECT 'vendor' AS role, CAST(vendor_id AS BIGINT) AS k, count(*) AS fact_rows FROM facts GROUP BY ALL
    UNION ALL SELECT 'payment_type', payment_type_id, count(*) FROM facts GROUP BY ALL
    UNION ALL SELECT 'rate_code', rate_code_id, count(*) FROM facts GROUP BY ALL
    UNION ALL SELECT 'pickup_location', pickup_location_id, count(*) FROM facts GROUP BY ALL
    UNION ALL SELECT 'dropoff_location', dropoff_location_id, count(*) FROM facts GROUP BY ALL
    UNION ALL SELECT 'pickup_date', pickup_date_id, count(*) FROM facts GROUP BY ALL
    UNION ALL SELECT 'dropoff_date', dropoff_date_id, count(*) FROM facts GROUP BY ALL
)
SELECT keys.role, keys.k, keys.fact_rows, dims.dim_rows
FROM keys LEFT JOIN dims ON keys.role = dims.role AND keys.k = dims.k
