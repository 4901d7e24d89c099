SELECT role,
       CAST(sum(fact_rows) AS BIGINT) AS fact_rows,
       CAST(coalesce(sum(fact_rows) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(fact_rows) FILTER (WHERE k IS NOT NULL AND dim_rows IS NULL), 0) AS BIGINT) AS unmatched_rows,
       CAST(coalesce(sum(fact_rows * (dim_rows - 1)) FILTER (WHERE dim_rows > 1), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(fact_rows) FILTER (WHERE k IS NOT NULL AND dim_rows IS NULL), 0) = 0
         AND coalesce(sum(fact_rows * (dim_rows - 1)) FILTER (WHERE dim_rows > 1), 0) = 0 AS ok
FROM star_keys
GROUP BY role
