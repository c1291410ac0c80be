-- Profiles without a valid token: their commands and pending files.
WITH c AS (
  SELECT regexp_extract(settings_id, '^profile_([^:]*):', 1) AS profile,
         CASE WHEN json_extract_string(status, '$.type') = 'processing_files' AND json_type(status, '$.files') = 'OBJECT'
              THEN len(list_filter(map_values(CAST(json_extract(status, '$.files') AS MAP(VARCHAR, VARCHAR))),
                                   lambda x: x = 'pending'))
              ELSE 0 END AS pending
  FROM commands
  WHERE starts_with(settings_id, 'profile_') AND contains(settings_id, ':')
), per AS (SELECT profile, count(*) AS n, sum(pending) AS p FROM c GROUP BY profile)
SELECT p.id, p.company_id, p.token_valid, coalesce(per.n, 0) AS n_commands, coalesce(per.p, 0) AS n_pending_files
FROM profiles p LEFT JOIN per ON per.profile = p.id
WHERE NOT coalesce(p.token_valid, false)
