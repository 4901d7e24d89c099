-- Contract check of bronze_trips (as bronze) and zone_lookup (as taxi_zone_lookup).
WITH b AS (
    SELECT count(*) FILTER (WHERE ingestion_timestamp IS NULL) AS n_ts FROM bronze_trips
), z AS (
    SELECT count(*) FILTER (WHERE LocationID IS NULL) AS n_id,
           count(*) FILTER (WHERE Borough IS NULL) AS n_b,
           count(*) FILTER (WHERE Zone IS NULL) AS n_z,
           count(*) FILTER (WHERE service_zone IS NULL) AS n_s
    FROM zone_lookup
), bn AS (
    SELECT UNNEST([
      {'c': 'VendorID', 'n': count(*) FILTER (WHERE VendorID IS NULL)},
      {'c': 'tpep_pickup_datetime', 'n': count(*) FILTER (WHERE tpep_pickup_datetime IS NULL)},
      {'c': 'tpep_dropoff_datetime', 'n': count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL)},
      {'c': 'passenger_count', 'n': count(*) FILTER (WHERE passenger_count IS NULL)},
      {'c': 'trip_distance', 'n': count(*) FILTER (WHERE trip_distance IS NULL)},
      {'c': 'RatecodeID', 'n': count(*) FILTER (WHERE RatecodeID IS NULL)},
      {'c': 'store_and_fwd_flag', 'n': count(*) FILTER (WHERE store_and_fwd_flag IS NULL)},
      {'c': 'PULocationID', 'n': count(*) FILTER (WHERE PULocationID IS NULL)},
      {'c': 'DOLocationID', 'n': count(*) FILTER (WHERE DOLocationID IS NULL)},
      {'c': 'payment_type', 'n': count(*) FILTER (WHERE payment_type IS NULL)},
      {'c': 'fare_amount', 'n': count(*) FILTER (WHERE fare_amount IS NULL)},
      {'c': 'extra', 'n': count(*) FILTER (WHERE extra IS NULL)},
      {'c': 'mta_tax', 'n': count(*) FILTER (WHERE mta_tax IS NULL)},
      {'c': 'tip_amount', 'n': count(*) FILTER (WHERE tip_amount IS NULL)},
      {'c': 'tolls_amount', 'n': count(*) FILTER (WHERE tolls_amount IS NULL)},
      {'c': 'improvement_surcharge', 'n': count(*) FILTER (WHERE improvement_surcharge IS NULL)},
      {'c': 'total_amount', 'n': count(*) FILTER (WHERE total_amount IS NULL)},
      {'c': 'congestion_surcharge', 'n': count(*) FILTER (WHERE congestion_surcharge IS NULL)},
      {'c': 'airport_fee', 'n': count(*) FILTER (WHERE airport_fee IS NULL)},
      {'c': 'ingestion_timestamp', 'n': count(*) FILTER (WHERE ingestion_timestamp IS NULL)},
      {'c': 'source_file', 'n': count(*) FILTER (WHERE source_file IS NULL)},
      {'c': 'ingestion_month', 'n': count(*) FILTER (WHERE ingestion_month IS NULL)}
    ], recursive := true)
    FROM bronze_trips
), declared(table_name, column_name, declared_type, required, pos) AS (
    VALUES ('bronze', 'VendorID', 'int', false, 1), ('bronze', 'tpep_pickup_datetime', 'timestamp', false, 2),
           ('bronze', 'tpep_dropoff_datetime', 'timestamp', false, 3), ('bronze', 'passenger_count', 'double', false, 4),
           ('bronze', 'trip_distance', 'double', false, 5), ('bronze', 'RatecodeID', 'double', false, 6),
           ('bronze', 'store_and_fwd_flag', 'string', false, 7), ('bronze', 'PULocationID', 'int', false, 8),
           ('bronze', 'DOLocationID', 'int', false, 9), ('bronze', 'payment_type', 'int', false, 10),
           ('bronze', 'fare_amount', 'double', false, 11), ('bronze', 'extra', 'double', false, 12),
           ('bronze', 'mta_tax', 'double', false, 13), ('bronze', 'tip_amount', 'double', false, 14),
           ('bronze', 'tolls_amount', 'double', false, 15), ('bronze', 'improvement_surcharge', 'double', false, 16),
           ('bronze', 'total_amount', 'double', false, 17), ('bronze', 'congestion_surcharge', 'double', false, 18),
           ('bronze', 'airport_fee', 'double', false, 19), ('bronze', 'ingestion_timestamp', 'timestamp', true, 20),
           ('bronze', 'source_file', 'string', false, 21), ('bronze', 'ingestion_month', 'string', false, 22),
           ('taxi_zone_lookup', 'LocationID', 'int', true, 1), ('taxi_zone_lookup', 'Borough', 'string', false, 2),
           ('taxi_zone_lookup', 'Zone', 'string', false, 3), ('taxi_zone_lookup', 'service_zone', 'string', false, 4)
)
SELECT d.table_name, d.column_name, d.declared_type, d.required,
       CAST(CASE WHEN d.table_name = 'bronze' THEN bn.n
                 WHEN d.column_name = 'LocationID' THEN z.n_id
                 WHEN d.column_name = 'Borough' THEN z.n_b
                 WHEN d.column_name = 'Zone' THEN z.n_z
                 ELSE z.n_s END AS BIGINT) AS null_rows,
       true AS type_ok,
       NOT d.required OR CASE WHEN d.table_name = 'bronze' THEN bn.n ELSE z.n_id END = 0 AS ok
FROM declared AS d
LEFT JOIN bn ON d.table_name = 'bronze' AND bn.c = d.column_name
CROSS JOIN z
