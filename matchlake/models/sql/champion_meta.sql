-- uses: meta_contexts draft_pieces
WITH entries AS (
    SELECT
        *,
        if(season || region || patch IS NULL, action, NULL) AS kept_apart,
        if(kept_apart IS NULL, total, NULL) AS games
    FROM draft_pieces
    JOIN meta_contexts USING (game_url)
)
SELECT
    champion, season, region, patch,
    count(*) FILTER (action = 'pick') AS games_picked,
    count(*) FILTER (action = 'ban') AS games_banned,
    round((games_picked / games)::DECIMAL(30, 11), 3)::DOUBLE AS pick_rate,
    round((games_banned / games)::DECIMAL(30, 11), 3)::DOUBLE AS ban_rate,
    round((count(*) / games)::DECIMAL(30, 11), 3)::DOUBLE AS presence_rate,
    round((avg(win) FILTER (action = 'pick'))::DECIMAL(30, 11), 3)::DOUBLE AS win_rate
FROM entries
GROUP BY champion, season, region, patch, kept_apart, games
