-- uses: load_teams
SELECT * EXCLUDE (extras)
FROM load_teams
WHERE games >= 5
