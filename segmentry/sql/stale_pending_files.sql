-- Pending ledger files whose command is a day old at the latest queue time.
WITH t AS (
  SELECT greatest(max(enqueued_at), max(started_at), max(finished_at)) AS t FROM queue_jobs
), files AS (
  SELECT c.event_revision, c.created_at, unnest(map_keys(m)) AS file, unnest(map_values(m)) AS status
  FROM (SELECT event_revision, created_at, CAST(json_extract(status, '$.files') AS MAP(VARCHAR, VARCHAR)) AS m
        FROM commands
        WHERE json_extract_string(status, '$.type') = 'processing_files' AND json_type(status, '$.files') = 'OBJECT') c
), waiting AS (
  SELECT DISTINCT
         CASE WHEN json_type(payload, '$.event_revision') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.event_revision') AS BIGINT)
              WHEN json_type(payload, '$.event_revision') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(payload, '$.event_revision'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(payload, '$.event_revision') AS BIGINT) END AS revision,
         json_extract_string(payload, '$.file') AS file
  FROM queue_jobs WHERE started_at IS NULL
)
SELECT f.event_revision, f.file, f.created_at, w.revision IS NOT NULL AS queued,
       (epoch_us((SELECT t FROM t)) - epoch_us(f.created_at)) / 3600e6 AS age_hours
FROM files f
LEFT JOIN waiting w ON w.revision = f.event_revision AND w.file = f.file
WHERE f.status = 'pending' AND f.created_at <= (SELECT t FROM t) - INTERVAL 24 HOUR
