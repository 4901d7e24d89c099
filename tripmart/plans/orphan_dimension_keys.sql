SELECT role, k AS key_value, CAST(fact_rows AS BIGINT) AS fact_rows
FROM star_keys
WHERE k IS NOT NULL AND dim_rows IS NULL
