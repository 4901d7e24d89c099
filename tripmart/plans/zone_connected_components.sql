WITH RECURSIVE nodes AS (
    SELECT DISTINCT id FROM (
        SELECT pickup_location_id AS id FROM facts UNION ALL SELECT dropoff_location_id FROM facts
    ) AS e WHERE id IS NOT NULL
), edges AS (
    SELECT DISTINCT pickup_location_id AS a, dropoff_location_id AS b FROM facts
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    UNION
    SELECT DISTINCT dropoff_location_id, pickup_location_id FROM facts
    WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
), reach(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reach.id, edges.b FROM reach JOIN edges ON reach.other = edges.a
), comp AS (
    SELECT id, min(other) AS component_id FROM reach GROUP BY id
)
SELECT CAST(c.id AS INTEGER) AS location_id, CAST(c.component_id AS INTEGER) AS component_id,
       CAST(count(*) OVER (PARTITION BY c.component_id) AS BIGINT) AS component_size
FROM comp AS c
