WITH objects AS (
    SELECT table_name, TRY_CAST(extras AS JSON) AS object
    FROM (
        SELECT 'raw_tournaments' AS table_name, extras FROM raw_tournaments
        UNION ALL SELECT 'raw_players', extras FROM raw_players
        UNION ALL SELECT 'raw_teams', extras FROM raw_teams
        UNION ALL SELECT 'raw_matches', extras FROM raw_matches
        UNION ALL SELECT 'raw_games', extras FROM raw_games
        UNION ALL SELECT 'raw_player_games', extras FROM raw_player_games
    )
),
levels AS (
    SELECT table_name, object, true AS is_outer FROM objects
    UNION ALL
    SELECT table_name, TRY_CAST(object ->> '/extras' AS JSON), false
    FROM objects
    WHERE json_type(object, '/extras') = 'VARCHAR'
),
fields AS (
    SELECT
        table_name, key AS field_name, if(type = 'VARCHAR', value ->> '$', NULL) AS text
    FROM levels, json_each(object)
    WHERE json_type(object) = 'OBJECT' AND NOT (is_outer AND key = 'extras')
)
SELECT
    table_name, field_name, count(*) AS row_count, count(DISTINCT text) AS distinct_values,
    max(length(text))::INTEGER AS longest_value
FROM fields
GROUP BY ALL
