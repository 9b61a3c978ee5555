-- uses: load_player_games team_game_facts
SELECT DISTINCT ON (game_url, team, player_name)
    game_url, team, player_name, nullif(nullif(champion, ''), 'None') AS champion,
    line.kills, deaths, assists, cs,
    (line.kills::BIGINT + assists) / nullif(game.kills, 0) AS kill_participation,
    win, match_date, season, region
FROM load_player_games AS line
JOIN team_game_facts AS game USING (game_url, team)
WHERE player_name <> 'None'
ORDER BY game_number NULLS LAST
