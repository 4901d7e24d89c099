WITH codes(rate_code_id, rate_code_desc) AS (
    VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
           (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Null/unknown')
), agg AS (
    SELECT rate_code_id, count(*) AS trips, CAST(avg(total_amount) AS DOUBLE) AS avg_total
    FROM facts GROUP BY 1
)
SELECT a.rate_code_id, c.rate_code_desc, a.trips,
       CAST(a.trips AS DOUBLE) / sum(a.trips) OVER () AS share, a.avg_total
FROM agg AS a LEFT JOIN codes AS c ON a.rate_code_id = c.rate_code_id
