-- First rule blocking create and enable, per profile id.
WITH ids AS (SELECT id FROM profiles UNION SELECT id FROM profile_directory),
vis AS (SELECT user_id, account_id, min(business_id) AS business_id FROM ad_accounts GROUP BY ALL),
p AS (
  SELECT p.id, p.token_valid,
         list_sort(list_filter(['ads_management', 'business_management'],
                               lambda s: NOT list_contains(coalesce(p.token_scopes, []), s))) AS missing,
         v.user_id IS NOT NULL AS visible, v.business_id
  FROM profiles p LEFT JOIN vis v
    ON v.user_id = p.user_id AND v.account_id = regexp_replace(p.ad_account_id, '^act_', '')
), j AS (
  SELECT ids.id, p.id IS NOT NULL AS stored, coalesce(p.token_valid, false) AS token_ok, p.missing,
         coalesce(p.visible, false) AS visible, p.business_id, d.id IS NOT NULL AS in_dir, d.status
  FROM ids LEFT JOIN p ON p.id = ids.id LEFT JOIN profile_directory d ON d.id = ids.id
), r AS (
  SELECT id, missing,
    CASE WHEN NOT stored THEN 'not_stored' WHEN NOT token_ok THEN 'invalid_token'
         WHEN len(missing) > 0 THEN 'missing_scopes' WHEN NOT visible THEN 'account_not_visible'
         WHEN business_id IS NULL THEN 'no_business' END AS create_reason,
    CASE WHEN NOT in_dir THEN 'not_in_directory' WHEN status <> 'disabled' THEN 'not_disabled'
         WHEN NOT stored THEN 'not_stored' WHEN NOT token_ok THEN 'invalid_token'
         WHEN NOT visible THEN 'account_not_visible' END AS enable_reason
  FROM j
)
SELECT id, 'create' AS mode, create_reason AS reason,
       CASE WHEN create_reason = 'missing_scopes' THEN missing END AS missing_scopes FROM r
UNION ALL
SELECT id, 'enable', enable_reason, CAST(NULL AS VARCHAR[]) FROM r
