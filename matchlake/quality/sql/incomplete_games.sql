-- uses: load_games load_player_games
SELECT
    game_url,
    coalesce(teams, 0) AS team_rows,
    coalesce(players, 0) AS player_rows,
    CASE
        WHEN teams IS NULL THEN 'no_teams'
        WHEN players IS NULL THEN 'no_players'
        ELSE 'wrong_count'
    END AS problem,
    game_url IN (SELECT url FROM game_pages WHERE http_status = 200 AND html <> '') AS has_page
FROM (SELECT game_url, count(*) AS teams FROM load_games GROUP BY ALL)
FULL JOIN (SELECT game_url, count(*) AS players FROM load_player_games GROUP BY ALL)
    USING (game_url)
WHERE team_rows <> 2 OR player_rows <> 10
