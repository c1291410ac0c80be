-- Queued jobs per subscription of snapshot-appended commands.
WITH t AS (
  SELECT greatest(max(enqueued_at), max(started_at), max(finished_at)) AS t FROM queue_jobs
), q AS (
  SELECT CASE WHEN json_type(payload, '$.event_revision') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.event_revision') AS BIGINT)
              WHEN json_type(payload, '$.event_revision') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(payload, '$.event_revision'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(payload, '$.event_revision') AS BIGINT) END AS revision
  FROM queue_jobs
  WHERE enqueued_at <= (SELECT t FROM t) AND (started_at IS NULL OR started_at > (SELECT t FROM t))
), c AS (
  SELECT event_revision, json_extract_string(payload, '$.payload.connection_id') AS connection_id
  FROM commands
  WHERE json_extract_string(payload, '$.payload_type') = 'snapshot-appended'
    AND json_type(payload, '$.payload.connection_id') = 'VARCHAR'
)
SELECT c.connection_id, count(*) AS n_queued
FROM q JOIN c ON q.revision = c.event_revision
GROUP BY c.connection_id
