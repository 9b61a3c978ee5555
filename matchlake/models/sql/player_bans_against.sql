-- uses: player_games_enriched dim_player draft_bans load_champ_roles
SELECT
    player_name, champion AS banned_champion, season, region,
    count(*) AS times_banned,
    round((times_banned / sum(times_banned) OVER in_season)::DECIMAL(30, 11), 3)::DOUBLE
        AS pct_of_bans
FROM (
    SELECT DISTINCT player_name, team AS own_team, game_url, season, region
    FROM player_games_enriched
)
JOIN dim_player USING (player_name)
JOIN draft_bans USING (game_url)
JOIN load_champ_roles ON champion_name = champion
WHERE team <> own_team AND position IN (primary_role, secondary_role)
GROUP BY player_name, champion, season, region
WINDOW in_season AS (PARTITION BY player_name, season)
