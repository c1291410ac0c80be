-- Ledger file statuses after folding each file's latest finished outcome.
WITH files AS (
  SELECT c.event_revision, unnest(map_keys(m)) AS file, unnest(map_values(m)) AS status
  FROM (SELECT event_revision, CAST(json_extract(status, '$.files') AS MAP(VARCHAR, VARCHAR)) AS m
        FROM commands
        WHERE json_extract_string(status, '$.type') = 'processing_files' AND json_type(status, '$.files') = 'OBJECT') c
), jobs AS (
  SELECT id, finished_at, outcome,
         CASE WHEN json_type(payload, '$.event_revision') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(payload, '$.event_revision') AS BIGINT)
              WHEN json_type(payload, '$.event_revision') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(payload, '$.event_revision'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(payload, '$.event_revision') AS BIGINT) END AS revision,
         CASE WHEN json_type(payload, '$.file') = 'VARCHAR' THEN json_extract_string(payload, '$.file') END AS file
  FROM queue_jobs WHERE outcome IS NOT NULL
), latest AS (
  SELECT revision, file, arg_max(outcome, (finished_at, id)) AS outcome FROM jobs GROUP BY revision, file
)
SELECT f.event_revision, f.file, coalesce(l.outcome, f.status) AS status
FROM files f LEFT JOIN latest l ON l.revision = f.event_revision AND l.file = f.file
