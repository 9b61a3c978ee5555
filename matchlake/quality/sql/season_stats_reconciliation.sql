-- uses: load_players player_game_facts
WITH site AS (
    SELECT player_name, season, sum(coalesce(games, 0))::BIGINT AS reported
    FROM load_players
    WHERE split IS DISTINCT FROM 'ALL'
    GROUP BY ALL
),
loaded AS (
    SELECT player_name, season, count(*) AS counted FROM player_game_facts GROUP BY ALL
)
SELECT
    player_name, season, coalesce(reported, 0) AS site_games, coalesce(counted, 0) AS loaded_games,
    CASE
        WHEN counted IS NULL THEN 'site_only'
        WHEN reported IS NULL THEN 'loaded_only'
        WHEN reported = counted THEN 'equal'
        ELSE 'differs'
    END AS verdict
FROM site
FULL JOIN loaded USING (player_name, season)
WHERE season IS NOT NULL
