-- The first ten jobs not yet started, by id.
SELECT id,
       CASE WHEN json_type(payload, '$.event_revision') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(payload, '$.event_revision') AS BIGINT)
            WHEN json_type(payload, '$.event_revision') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(payload, '$.event_revision'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(payload, '$.event_revision') AS BIGINT) END AS revision,
       CASE WHEN json_type(payload, '$.file') = 'VARCHAR' THEN json_extract_string(payload, '$.file') END AS file,
       enqueued_at
FROM queue_jobs
WHERE started_at IS NULL
ORDER BY id
LIMIT 10
