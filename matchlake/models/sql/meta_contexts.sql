-- uses: load_games player_games_enriched
-- Each loaded game in each of its contexts, with the number of games in that context.
SELECT *, count(*) OVER (PARTITION BY season, region, patch) AS total
FROM (SELECT DISTINCT game_url FROM load_games)
LEFT JOIN (SELECT DISTINCT game_url, season, region, patch FROM player_games_enriched)
    USING (game_url)
