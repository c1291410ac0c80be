-- Heartbeats per UTC hour across the log span.
WITH b AS (
  SELECT date_trunc('hour', min(logged_at)::TIMESTAMP) AS lo, date_trunc('hour', max(logged_at)::TIMESTAMP) AS hi
  FROM log_lines
), g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM b),
h AS (
  SELECT date_trunc('hour', logged_at::TIMESTAMP) AS hour_start, count(*) AS n
  FROM log_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.message') = 'VARCHAR'
    AND contains(json_extract_string(line, '$.message'), 'event consumer heartbeat')
  GROUP BY 1
)
SELECT g.hour_start, coalesce(h.n, 0) AS n_heartbeats,
       CASE WHEN coalesce(h.n, 0) >= 2 THEN 'ok' WHEN h.n = 1 THEN 'alarm' ELSE 'no_data' END AS state
FROM g LEFT JOIN h USING (hour_start)
