-- One catalog row per listed audience id.
WITH a AS (
  SELECT DISTINCT x.id AS audience_id, regexp_replace(x.account_id, '^act_', '') AS account_id, x.name,
         nullif(x.description, '') AS description, to_timestamp(x.time_created) AS created_at
  FROM (SELECT unnest(audiences) AS x FROM ad_accounts) WHERE x.id IS NOT NULL
), n AS (SELECT account_id, min(name) AS account_name FROM ad_accounts GROUP BY account_id)
SELECT a.audience_id, a.account_id, n.account_name, a.name, a.description, a.created_at
FROM a LEFT JOIN n USING (account_id)
