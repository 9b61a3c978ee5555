-- uses: load_games load_player_games game_context
WITH pairs AS (
    SELECT * FROM load_games QUALIFY count(*) OVER (PARTITION BY game_url) = 2
),
sides AS (
    SELECT game_url, team, min(team_side) AS side
    FROM load_player_games
    WHERE team_side IN ('blue', 'red')
    GROUP BY ALL
    HAVING count(DISTINCT team_side) = 1
)
SELECT
    own.game_url, own.team, other.team AS opponent, own.result = 'WIN' AS win, side,
    own.kills, own.towers, own.dragons, own.barons, own.gold,
    own.gold::BIGINT - other.gold AS gold_diff, own.first_blood, own.first_tower,
    tournament, patch, match_date, season, region
FROM pairs AS own
JOIN pairs AS other ON other.game_url = own.game_url
LEFT JOIN sides ON sides.game_url = own.game_url AND sides.team = own.team
LEFT JOIN game_context ON game_context.game_url = own.game_url
WHERE (own.result = 'WIN' AND other.result = 'LOSS')
    OR (own.result = 'LOSS' AND other.result = 'WIN')
