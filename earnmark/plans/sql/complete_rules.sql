SELECT *
FROM split_rules
WHERE role_id IS NOT NULL AND ratio IS NOT NULL AND to_role_id IS NOT NULL
