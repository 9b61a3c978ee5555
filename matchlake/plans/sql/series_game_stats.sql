-- uses: load_games load_matches parsed_lists
WITH named AS (
    SELECT DISTINCT
        regexp_extract(unnest(list_append(items, match_url)), '/game/stats/[0-9]+/') AS id,
        tournament, match_name, patch, match_date, team1, team2
    FROM load_matches
    LEFT JOIN parsed_lists ON text = game_urls
)
SELECT game_url, named.* EXCLUDE (id), game.* EXCLUDE (game_url, extras)
FROM load_games AS game
LEFT JOIN named ON id = nullif(regexp_extract(game_url, '/game/stats/[0-9]+/'), '')
