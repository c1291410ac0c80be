-- Destination error code and class of each job with an error.
WITH e AS (
  SELECT id,
         CASE WHEN json_valid(error) AND json_type(error) = 'OBJECT'
                   AND json_type(error, '$.error.code') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(error, '$.error.code') AS BIGINT) END AS error_code
  FROM queue_jobs WHERE error IS NOT NULL
)
SELECT id, error_code,
       CASE WHEN error_code = 190 THEN 'invalid_token'
            WHEN error_code IN (1, 2, 4, 17, 341, 368) THEN 'retryable'
            ELSE 'fatal' END AS error_class
FROM e
