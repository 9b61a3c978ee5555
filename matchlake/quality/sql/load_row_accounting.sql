-- uses: load_tournaments load_players load_teams load_matches load_games load_player_games
-- uses: load_champ_roles
WITH all_rows (table_name, content, accepted) AS (
    SELECT 'raw_tournaments', to_json(r), trname <> ''
    FROM raw_tournaments AS r
    UNION ALL
    SELECT 'raw_players', to_json(r), name <> ''
    FROM raw_players AS r
    UNION ALL
    SELECT 'raw_teams', to_json(r), name <> ''
    FROM raw_teams AS r
    UNION ALL
    SELECT 'raw_matches', to_json(r), match_name <> ''
    FROM raw_matches AS r
    UNION ALL
    SELECT 'raw_games', to_json(r), '' NOT IN (team, game_url)
    FROM raw_games AS r
    UNION ALL
    SELECT 'raw_player_games', to_json(r), '' NOT IN (team, game_url, player_name)
    FROM raw_player_games AS r
    UNION ALL
    SELECT 'raw_champ_roles', to_json(r), champion_name || primary_role IS NOT NULL
    FROM raw_champ_roles AS r
),
loads (table_name, loaded_rows) AS (
    SELECT 'raw_tournaments', count(*) FROM load_tournaments
    UNION ALL SELECT 'raw_players', count(*) FROM load_players
    UNION ALL SELECT 'raw_teams', count(*) FROM load_teams
    UNION ALL SELECT 'raw_matches', count(*) FROM load_matches
    UNION ALL SELECT 'raw_games', count(*) FROM load_games
    UNION ALL SELECT 'raw_player_games', count(*) FROM load_player_games
    UNION ALL SELECT 'raw_champ_roles', count(*) FROM load_champ_roles
)
SELECT
    table_name,
    count(content) AS raw_rows,
    count(content) FILTER (accepted IS NOT TRUE) AS rejected_rows,
    count(content) FILTER (accepted) - count(DISTINCT content) FILTER (accepted) AS exact_repeats,
    count(DISTINCT content) FILTER (accepted) - loaded_rows AS conflicting_rows,
    loaded_rows
FROM loads
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name, loaded_rows
