SELECT vendor_id,
       count(*) AS trips,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS flag_y,
       count(*) FILTER (WHERE store_and_fwd_flag = 'N') AS flag_n,
       count(*) FILTER (WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('Y', 'N')) AS flag_other,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS flag_null,
       CAST(count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS DOUBLE) / count(*) AS share_y
FROM facts
GROUP BY 1
