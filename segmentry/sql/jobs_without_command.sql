-- Queue jobs whose revision has no command.
WITH q AS (
  SELECT id, enqueued_at,
         CASE WHEN json_type(payload, '$.event_revision') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.event_revision') AS BIGINT)
              WHEN json_type(payload, '$.event_revision') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(payload, '$.event_revision'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(payload, '$.event_revision') AS BIGINT) END AS revision,
         CASE WHEN json_type(payload, '$.file') = 'VARCHAR' THEN json_extract_string(payload, '$.file') END AS file,
         coalesce(json_extract_string(payload, '$.type') = 'file' AND json_type(payload, '$.type') = 'VARCHAR', false) AS replay
  FROM queue_jobs
)
SELECT id, revision, file, replay, enqueued_at FROM q
WHERE revision IS NULL OR revision NOT IN (SELECT event_revision FROM commands)
