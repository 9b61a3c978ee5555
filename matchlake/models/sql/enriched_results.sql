-- uses: player_games_enriched load_games
-- Enriched lines that have a champion, with their ratio and their team's outcome.
SELECT
    line.*,
    game.team IS NOT NULL AS has_game,
    (game.result IS NOT DISTINCT FROM 'WIN')::INTEGER AS won,
    (line.kills::BIGINT + assists) / if(deaths = 0, 1, deaths) AS kda
FROM player_games_enriched AS line
LEFT JOIN load_games AS game ON game.game_url = line.game_url AND game.team = line.team
WHERE champion IS NOT NULL
