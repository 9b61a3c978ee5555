-- uses: player_games_enriched draft_pieces
WITH recent AS (
    SELECT *, count(DISTINCT game_url) OVER (PARTITION BY team) AS total_games
    FROM (SELECT DISTINCT game_url, team, season FROM player_games_enriched)
    WHERE season IN ('S15', 'S16')
)
SELECT
    team, champion,
    count(*) FILTER (action = 'pick') AS times_picked,
    count(*) FILTER (action = 'ban') AS times_banned,
    round(coalesce(avg(win) FILTER (action = 'pick'), 0)::DECIMAL(30, 11), 3)::DOUBLE
        AS pick_win_rate,
    total_games,
    round((times_picked / total_games)::DECIMAL(30, 11), 3)::DOUBLE AS pick_rate,
    round((times_banned / total_games)::DECIMAL(30, 11), 3)::DOUBLE AS ban_rate
FROM draft_pieces
JOIN recent USING (game_url, team)
GROUP BY team, champion, total_games
