-- Ledger file entries per company and status.
WITH f AS (
  SELECT c.event_revision, regexp_extract(c.settings_id, '^profile_([^:]*):', 1) AS profile,
         unnest(map_values(CAST(json_extract(c.status, '$.files') AS MAP(VARCHAR, VARCHAR)))) AS status
  FROM commands c
  WHERE json_extract_string(c.status, '$.type') = 'processing_files'
    AND json_type(c.status, '$.files') = 'OBJECT'
)
SELECT p.company_id, f.status, count(*) AS n_files, count(DISTINCT f.event_revision) AS n_commands
FROM f LEFT JOIN profiles p ON p.id = f.profile
GROUP BY ALL
