-- Users to revoke and profiles to archive per company.
SELECT DISTINCT p.company_id, 'revoke_user' AS action, p.user_id AS target
FROM profile_directory d JOIN profiles p ON p.id = d.id AND p.company_id = d.company_id
WHERE p.token_valid
UNION
SELECT DISTINCT p.company_id, 'archive_profile', p.id
FROM profile_directory d JOIN profiles p ON p.id = d.id AND p.company_id = d.company_id
