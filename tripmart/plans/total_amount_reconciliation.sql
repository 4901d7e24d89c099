SELECT ingestion_month,
       count(*) AS fact_rows,
       count(*) FILTER (WHERE abs(gap) > 0.01) AS mismatched_rows,
       CAST(sum(gap) FILTER (WHERE abs(gap) > 0.01) AS DECIMAL(20,2)) AS mismatch_amount,
       CAST(max(abs(gap)) AS DECIMAL(20,2)) AS max_abs_gap
FROM (
    SELECT ingestion_month,
           total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
                           + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
                           + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
                           + coalesce(airport_fee, 0)) AS gap
    FROM facts
) AS f
GROUP BY 1
