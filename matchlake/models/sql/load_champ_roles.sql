SELECT DISTINCT ON (champion_name) champion_name, primary_role, secondary_role
FROM raw_champ_roles
WHERE champion_name IS NOT NULL AND primary_role IS NOT NULL
ORDER BY ALL NULLS FIRST
