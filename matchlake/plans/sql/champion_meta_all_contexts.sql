-- uses: meta_contexts salvaged_draft_actions
SELECT
    champion, season, region, patch,
    count(*) FILTER (action = 'pick') AS games_picked,
    count(*) FILTER (action = 'ban') AS games_banned,
    round((games_picked / total)::DECIMAL(30, 11), 3)::DOUBLE AS pick_rate,
    round((games_banned / total)::DECIMAL(30, 11), 3)::DOUBLE AS ban_rate,
    round((count(*) / total)::DECIMAL(30, 11), 3)::DOUBLE AS presence_rate,
    round((avg(win::INTEGER) FILTER (action = 'pick'))::DECIMAL(30, 11), 3)::DOUBLE AS win_rate
FROM salvaged_draft_actions
JOIN meta_contexts USING (game_url)
GROUP BY champion, season, region, patch, total
