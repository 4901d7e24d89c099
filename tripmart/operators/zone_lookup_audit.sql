WITH flags AS (
    SELECT CAST(LocationID AS INTEGER) AS location_id,
           (Borough IS NULL)::INT + (Zone IS NULL)::INT + (service_zone IS NULL)::INT AS nulls,
           coalesce(regexp_matches(Borough, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'), false)::INT
         + coalesce(regexp_matches(Zone, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'), false)::INT
         + coalesce(regexp_matches(service_zone, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'), false)::INT AS padded
    FROM zone_lookup
)
SELECT location_id, count(*) AS copies, CAST(sum(nulls) AS BIGINT) AS null_values, CAST(sum(padded) AS BIGINT) AS padded_values
FROM flags
GROUP BY 1
HAVING count(*) > 1 OR sum(nulls) > 0 OR sum(padded) > 0
