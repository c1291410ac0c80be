-- Daily API requests and response bytes per route, method and status class.
WITH resp AS (
  SELECT logged_at, line
  FROM (SELECT logged_at, CASE WHEN json_valid(line) THEN line END AS line FROM log_lines WHERE service = 'api')
  WHERE json_type(line) = 'OBJECT' AND json_type(line, '$.status') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(line, '$.status'), '[0-9]{3}')
)
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day,
       CASE WHEN json_type(line, '$.resourcePath') = 'VARCHAR' THEN json_extract_string(line, '$.resourcePath') END AS resource_path,
       CASE WHEN json_type(line, '$.httpMethod') = 'VARCHAR' THEN json_extract_string(line, '$.httpMethod') END AS http_method,
       left(json_extract_string(line, '$.status'), 1) || 'xx' AS status_class,
       count(*) AS n_requests,
       sum(CASE WHEN json_type(line, '$.responseLength') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(line, '$.responseLength') AS BIGINT)
                WHEN json_type(line, '$.responseLength') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(line, '$.responseLength'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(line, '$.responseLength') AS BIGINT)
                ELSE 0 END) AS response_bytes
FROM resp GROUP BY ALL
