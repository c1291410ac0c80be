-- Directory entries with a stored profile.
SELECT p.id, p.company_id, d.name, d.description, d.status, p.ad_account_id, p.audience_id, p.audience_name,
       p.token_valid, p.created_at, p.updated_at
FROM profile_directory d JOIN profiles p ON p.id = d.id AND p.company_id = d.company_id
