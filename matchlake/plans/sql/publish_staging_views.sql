-- uses: load_tournaments load_players load_teams load_matches load_games load_player_games
-- uses: load_champ_roles
WITH counts AS (
    SELECT
        'stg_tournaments' AS view_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (extras)))
    FROM load_tournaments
    UNION ALL BY NAME
    SELECT
        'stg_players' AS view_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (extras, player_id, link)))
    FROM load_players
    UNION ALL BY NAME
    SELECT
        'stg_teams' AS view_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (extras)))
    FROM load_teams
    UNION ALL BY NAME
    SELECT
        'stg_matches' AS view_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (extras)))
    FROM load_matches
    UNION ALL BY NAME
    SELECT
        'stg_games' AS view_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (extras)))
    FROM load_games
    UNION ALL BY NAME
    SELECT
        'stg_player_games' AS view_name, count(*) AS row_count,
        count(COLUMNS(* EXCLUDE (extras, team)))
    FROM load_player_games
    UNION ALL BY NAME
    SELECT
        'stg_champ_roles' AS view_name, count(*) AS row_count,
        count(COLUMNS(*))
    FROM load_champ_roles
)
SELECT view_name, column_name, row_count, filled_count
FROM (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (view_name, row_count))
    INTO NAME column_name VALUE filled_count
)
