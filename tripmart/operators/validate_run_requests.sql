WITH parsed AS (
    SELECT request_id,
           strftime(date_trunc('month', timezone('UTC', received_at)) - INTERVAL 3 MONTH, '%Y-%m') AS default_month,
           CASE WHEN coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT' THEN body END AS obj
    FROM run_requests
), fields AS (
    SELECT request_id, default_month,
           json_type(obj, '$.start_date') AS s_type,
           CASE WHEN json_type(obj, '$.start_date') = 'VARCHAR' THEN obj ->> '$.start_date'
                ELSE CAST(json_extract(obj, '$.start_date') AS VARCHAR) END AS s_val,
           json_type(obj, '$.end_date') AS e_type,
           CASE WHEN json_type(obj, '$.end_date') = 'VARCHAR' THEN obj ->> '$.end_date'
                ELSE CAST(json_extract(obj, '$.end_date') AS VARCHAR) END AS e_val,
           CASE WHEN json_type(obj, '$.write_mode') = 'VARCHAR' THEN obj ->> '$.write_mode'
                ELSE CAST(json_extract(obj, '$.write_mode') AS VARCHAR) END AS m_val
    FROM parsed
), resolved AS (
    SELECT request_id,
           coalesce(s_val, default_month) AS start_month,
           s_type IS NULL OR s_type = 'VARCHAR' AS s_text,
           coalesce(e_val, default_month) AS end_month,
           e_type IS NULL OR e_type = 'VARCHAR' AS e_text,
           coalesce(m_val, 'replace_months') AS write_mode
    FROM fields
), checked AS (
    SELECT *,
           CASE
             WHEN NOT (s_text AND regexp_full_match(start_month, '[0-9]{4}-(0[1-9]|1[0-2])')) THEN 'bad_start'
             WHEN NOT (e_text AND regexp_full_match(end_month, '[0-9]{4}-(0[1-9]|1[0-2])')) THEN 'bad_end'
             WHEN start_month > end_month THEN 'reversed'
             WHEN write_mode NOT IN ('replace_months', 'overwrite', 'append', 'ignore', 'errorifexists') THEN 'bad_mode'
           END AS reason
    FROM resolved
)
SELECT request_id, start_month, end_month, write_mode,
       CASE WHEN reason IS NULL THEN
         CAST((CAST(substr(end_month, 1, 4) AS INTEGER) * 12 + CAST(substr(end_month, 6, 2) AS INTEGER))
            - (CAST(substr(start_month, 1, 4) AS INTEGER) * 12 + CAST(substr(start_month, 6, 2) AS INTEGER)) + 1 AS INTEGER)
       END AS months,
       reason IS NULL AS valid,
       reason
FROM checked
