-- Finished jobs per day, outcome and error class.
WITH e AS (
  SELECT finished_at, outcome, batches_sent, error,
         CASE WHEN json_valid(error) AND json_type(error) = 'OBJECT'
                   AND json_type(error, '$.error.code') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(error, '$.error.code') AS BIGINT) END AS code
  FROM queue_jobs WHERE finished_at IS NOT NULL AND outcome IS NOT NULL
)
SELECT CAST(timezone('UTC', finished_at) AS DATE) AS day, outcome,
       CASE WHEN outcome <> 'failed' OR error IS NULL THEN NULL
            WHEN code = 190 THEN 'invalid_token'
            WHEN code IN (1, 2, 4, 17, 341, 368) THEN 'retryable'
            ELSE 'fatal' END AS error_class,
       count(*) AS n_jobs, coalesce(sum(batches_sent), 0) AS batches_sent
FROM e GROUP BY ALL
