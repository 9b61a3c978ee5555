-- uses: player_games_enriched
WITH latest AS (
    SELECT DISTINCT ON (player_name)
        team, player_name, count(*) AS games_played, max(match_date) AS last_game
    FROM player_games_enriched
    WHERE season = 'S16'
    GROUP BY team, player_name
    ORDER BY last_game DESC NULLS LAST, games_played DESC, team
)
SELECT *
FROM latest
QUALIFY 5 >= row_number() OVER (
    PARTITION BY team ORDER BY games_played DESC, last_game DESC NULLS LAST, player_name
)
