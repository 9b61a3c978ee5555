-- uses: load_games load_champ_roles parsed_lists
WITH entries AS (
    SELECT
        game_url, team, action,
        generate_subscripts(items, 1)::INTEGER AS slot,
        unnest(items) AS champion,
        result IS NOT DISTINCT FROM 'WIN' AS win
    FROM (UNPIVOT load_games ON picks AS pick, bans AS ban INTO NAME action VALUE text)
    JOIN parsed_lists USING (text)
)
SELECT entries.*, primary_role
FROM entries
LEFT JOIN load_champ_roles ON champion_name = champion
WHERE champion NOT IN ('', 'No ban')
