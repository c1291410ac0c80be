-- Every stored profile, flagging half-set audience fields.
SELECT id, company_id, user_id, ad_account_id, audience_id, audience_name, business_id,
       CASE WHEN (audience_id IS NULL) <> (audience_name IS NULL) THEN 'inconsistent_audience' END AS error
FROM profiles
