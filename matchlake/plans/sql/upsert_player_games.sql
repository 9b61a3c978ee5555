-- uses: load_player_games latest_player_records
WITH versions AS (
    SELECT * EXCLUDE (extras) FROM load_player_games
    UNION ALL BY NAME
    SELECT * FROM latest_player_records
)
SELECT DISTINCT ON (game_url, game_number, player_name, team)
    * EXCLUDE (record_id),
    CASE
        WHEN count(*) OVER (PARTITION BY game_url, game_number, player_name, team) = 2
            THEN 'updated'
        WHEN record_id IS NULL THEN 'kept'
        ELSE 'inserted'
    END AS change_kind,
    record_id
FROM versions
ORDER BY record_id NULLS LAST
