-- uses: load_matches
SELECT * EXCLUDE (match_url, game_urls, extras)
FROM load_matches
WHERE winner IS NOT NULL
