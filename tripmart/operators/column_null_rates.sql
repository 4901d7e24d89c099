-- NaN is tested on the value's text, which column statistics cannot fold away.
SELECT ingestion_month, column_name, rows, null_rows, nan_rows, CAST(null_rows AS DOUBLE) / rows AS null_rate
FROM (
    SELECT ingestion_month, count(*) AS rows,
           UNNEST([
             {'column_name': 'VendorID', 'null_rows': count(*) FILTER (WHERE VendorID IS NULL), 'nan_rows': CAST(0 AS BIGINT)},
             {'column_name': 'tpep_pickup_datetime', 'null_rows': count(*) FILTER (WHERE tpep_pickup_datetime IS NULL), 'nan_rows': CAST(0 AS BIGINT)},
             {'column_name': 'tpep_dropoff_datetime', 'null_rows': count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL), 'nan_rows': CAST(0 AS BIGINT)},
             {'column_name': 'passenger_count', 'null_rows': count(*) FILTER (WHERE passenger_count IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(passenger_count AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'trip_distance', 'null_rows': count(*) FILTER (WHERE trip_distance IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(trip_distance AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'RatecodeID', 'null_rows': count(*) FILTER (WHERE RatecodeID IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(RatecodeID AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'store_and_fwd_flag', 'null_rows': count(*) FILTER (WHERE store_and_fwd_flag IS NULL), 'nan_rows': CAST(0 AS BIGINT)},
             {'column_name': 'PULocationID', 'null_rows': count(*) FILTER (WHERE PULocationID IS NULL), 'nan_rows': CAST(0 AS BIGINT)},
             {'column_name': 'DOLocationID', 'null_rows': count(*) FILTER (WHERE DOLocationID IS NULL), 'nan_rows': CAST(0 AS BIGINT)},
             {'column_name': 'payment_type', 'null_rows': count(*) FILTER (WHERE payment_type IS NULL), 'nan_rows': CAST(0 AS BIGINT)},
             {'column_name': 'fare_amount', 'null_rows': count(*) FILTER (WHERE fare_amount IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(fare_amount AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'extra', 'null_rows': count(*) FILTER (WHERE extra IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(extra AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'mta_tax', 'null_rows': count(*) FILTER (WHERE mta_tax IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(mta_tax AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'tip_amount', 'null_rows': count(*) FILTER (WHERE tip_amount IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(tip_amount AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'tolls_amount', 'null_rows': count(*) FILTER (WHERE tolls_amount IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(tolls_amount AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'improvement_surcharge', 'null_rows': count(*) FILTER (WHERE improvement_surcharge IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(improvement_surcharge AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'total_amount', 'null_rows': count(*) FILTER (WHERE total_amount IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(total_amount AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'congestion_surcharge', 'null_rows': count(*) FILTER (WHERE congestion_surcharge IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(congestion_surcharge AS VARCHAR) IN ('nan', '-nan')))},
             {'column_name': 'airport_fee', 'null_rows': count(*) FILTER (WHERE airport_fee IS NULL), 'nan_rows': count(*) FILTER (WHERE (CAST(airport_fee AS VARCHAR) IN ('nan', '-nan')))}
           ], recursive := true)
    FROM bronze_trips
    GROUP BY ingestion_month
) AS long
