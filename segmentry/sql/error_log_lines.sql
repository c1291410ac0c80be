-- Lines logged at level ERROR.
SELECT logged_at, service,
       CASE WHEN json_type(line, '$.message') = 'VARCHAR' THEN json_extract_string(line, '$.message') END AS message
FROM log_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.level') = 'VARCHAR'
  AND json_extract_string(line, '$.level') = 'ERROR'
