-- uses: player_game_facts
WITH lineups AS (
    SELECT team, win, match_date, list(player_name ORDER BY player_name) AS names
    FROM player_game_facts
    GROUP BY game_url, team, win, match_date
    HAVING count(*) = 5
)
SELECT
    team, names[1] AS player_1, names[2] AS player_2, names[3] AS player_3, names[4] AS player_4,
    names[5] AS player_5,
    count(*) AS games,
    count(*) FILTER (win) AS wins,
    min(match_date) AS first_game,
    max(match_date) AS last_game,
    games / sum(games) OVER (PARTITION BY team) AS team_share
FROM lineups
GROUP BY team, names
