-- uses: team_game_facts load_games parsed_lists
WITH taken AS (
    SELECT game_url, team, season, win, dragon_type, count(*)::INTEGER AS times_taken
    FROM (
        SELECT game_url, team, season, win, unnest(items) AS dragon_type
        FROM team_game_facts
        JOIN load_games USING (game_url, team)
        JOIN parsed_lists ON text = dragon_types
    )
    WHERE dragon_type <> ''
    GROUP BY ALL
)
SELECT
    season, dragon_type, times_taken, count(*) AS team_games, count(*) FILTER (win) AS wins,
    wins / team_games AS win_rate
FROM taken
GROUP BY season, dragon_type, times_taken
