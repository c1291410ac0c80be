-- Failed-delivery error lines per revision and file.
WITH e AS (
  SELECT logged_at, json_extract_string(line, '$.message') AS message
  FROM log_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.level') = 'VARCHAR'
    AND json_extract_string(line, '$.level') = 'ERROR' AND json_type(line, '$.message') = 'VARCHAR'
)
SELECT TRY_CAST(regexp_extract(message, '^delivery failed\. Job\((-?[0-9]+),([^,]*),', 1) AS BIGINT) AS revision,
       regexp_extract(message, '^delivery failed\. Job\((-?[0-9]+),([^,]*),', 2) AS file,
       count(*) AS n_lines, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM e WHERE regexp_matches(message, '^delivery failed\. Job\((-?[0-9]+),([^,]*),')
GROUP BY ALL
