-- Log rows per hour, service and level.
SELECT date_trunc('hour', logged_at::TIMESTAMP) AS hour_start, service,
       CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.level') = 'VARCHAR'
            THEN json_extract_string(line, '$.level') END AS level,
       count(*) AS n_lines
FROM log_lines GROUP BY ALL
