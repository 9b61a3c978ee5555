-- uses: load_games load_matches
SELECT
    game_url, tournament, match_name, patch, match_date, team1, team2,
    game.* EXCLUDE (game_url, extras)
FROM load_games AS game
LEFT JOIN load_matches
    ON regexp_extract(match_url, '/game/stats/[0-9]+/')
        = regexp_extract(game_url, '/game/stats/[0-9]+/')
