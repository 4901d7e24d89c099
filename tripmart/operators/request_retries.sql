-- A request with its predecessor's body, at most a minute after it; the run is the last request that is no retry.
WITH ordered AS (
    SELECT *, lag(request_id) OVER w AS previous_request_id,
           coalesce(body IS NOT DISTINCT FROM lag(body) OVER w
                    AND received_at <= lag(received_at) OVER w + INTERVAL 60 SECOND, false) AS retry
    FROM run_requests WINDOW w AS (ORDER BY received_at, request_id)
), runs AS (
    SELECT *, last_value(CASE WHEN NOT retry THEN request_id END IGNORE NULLS)
              OVER (ORDER BY received_at, request_id) AS run_request_id
    FROM ordered
)
SELECT request_id, received_at, previous_request_id, run_request_id FROM runs WHERE retry
