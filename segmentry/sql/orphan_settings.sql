-- Stored settings whose audience no ad account lists.
SELECT id, audience_id, regexp_extract(id, '^profile_([^:]*):', 1) AS profile_id,
       regexp_extract(id, '^profile_[^:]*:([^_]*)_', 1) AS target_kind,
       regexp_extract(id, '^profile_[^:]*:[^_]*_(.*)$', 1) AS target_id
FROM audience_settings
WHERE audience_id NOT IN (SELECT a.id FROM (SELECT unnest(audiences) AS a FROM ad_accounts) WHERE a.id IS NOT NULL)
