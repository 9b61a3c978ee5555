-- uses: load_matches load_tournaments parsed_lists
WITH mentions AS (
    SELECT *, unnest(items) AS game_url, generate_subscripts(items, 1)::INTEGER AS game_number
    FROM load_matches
    JOIN parsed_lists ON text = game_urls
)
SELECT DISTINCT ON (game_url)
    game_url, game_number, match_name, tournament, nullif(nullif(patch, ''), 'None') AS patch,
    match_date, season, region
FROM mentions
LEFT JOIN load_tournaments ON tournament_name = tournament
WHERE game_url <> ''
ORDER BY
    match_date NULLS LAST, tournament NULLS LAST, match_name, game_number,
    (match_date BETWEEN first_game AND last_game) IS NOT TRUE, season NULLS LAST, region NULLS LAST
