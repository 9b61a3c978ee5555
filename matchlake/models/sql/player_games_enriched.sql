-- uses: load_player_games load_matches load_tournaments
WITH mentions AS (
    SELECT
        tournament, patch, match_date,
        unnest(string_split(regexp_replace(game_urls, $$[\[\]'\s]$$, '', 'g'), ',')) AS game_url
    FROM load_matches
)
SELECT line.* EXCLUDE (extras), tournament, patch, match_date, season, region
FROM load_player_games AS line
LEFT JOIN mentions USING (game_url)
LEFT JOIN load_tournaments ON tournament_name = tournament
