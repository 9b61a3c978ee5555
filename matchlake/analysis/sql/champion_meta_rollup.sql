-- uses: load_games game_context draft_actions
WITH grains AS (
    SELECT
        game_url, grain,
        if(grain <> 'all', season, NULL) AS season,
        if(grain IN ('region', 'patch'), region, NULL) AS region,
        if(grain = 'patch', patch, NULL) AS patch
    FROM (
        SELECT DISTINCT game_url, unnest(['patch', 'region', 'season', 'all']) AS grain
        FROM load_games
    )
    LEFT JOIN game_context USING (game_url)
)
SELECT
    grain, season, region, patch, champion, total_games,
    count(*) FILTER (action = 'pick') AS picks,
    count(*) FILTER (action = 'ban') AS bans,
    count(*) FILTER (action = 'pick' AND win) AS wins,
    (picks + bans) / total_games AS presence_rate,
    wins / nullif(picks, 0) AS win_rate
FROM (
    SELECT *, count(*) OVER (PARTITION BY grain, season, region, patch) AS total_games FROM grains
)
JOIN draft_actions USING (game_url)
GROUP BY grain, season, region, patch, champion, total_games
