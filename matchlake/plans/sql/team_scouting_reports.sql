-- uses: current_rosters dim_player player_champion_pools player_bans_against team_draft_tendencies
WITH tallies AS (
    SELECT 'pool' AS topic, player_name AS owner, champion, sum(games_played) AS times
    FROM player_champion_pools
    GROUP BY ALL
    UNION ALL
    SELECT 'faced', player_name, banned_champion, sum(times_banned)
    FROM player_bans_against
    WHERE season = 'S16'
    GROUP BY ALL
    UNION ALL
    SELECT 'own', team, champion, times_banned FROM team_draft_tendencies WHERE times_banned > 0
),
tops AS (
    SELECT topic, owner, list(champion ORDER BY times DESC, champion)[:3] AS champions
    FROM tallies
    GROUP BY ALL
)
SELECT
    team, player_name, games_played, position, country,
    coalesce(pool.champions, []) AS top_champions,
    coalesce(faced.champions, []) AS top_bans_against,
    coalesce(own.champions, []) AS team_top_bans
FROM current_rosters
LEFT JOIN dim_player USING (player_name)
LEFT JOIN tops AS pool ON pool.topic = 'pool' AND pool.owner = player_name
LEFT JOIN tops AS faced ON faced.topic = 'faced' AND faced.owner = player_name
LEFT JOIN tops AS own ON own.topic = 'own' AND own.owner = team
