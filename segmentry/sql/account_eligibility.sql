-- Each user's ad accounts with the prefixed id and eligibility.
SELECT DISTINCT user_id, account_id, 'act_' || account_id AS ad_account, name, business_id,
       business_id IS NOT NULL AND coalesce(user_tos_accepted['custom_audience_tos'] = 1, false) AS eligible
FROM ad_accounts
