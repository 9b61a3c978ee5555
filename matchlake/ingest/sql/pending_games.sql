-- uses: parsed_lists
-- The work list of games without its chunk numbers, which may be dealt in any order.
SELECT game_url, count(*) AS times_listed
FROM (SELECT unnest(items) AS game_url FROM raw_matches JOIN parsed_lists ON text = game_urls)
ANTI JOIN raw_games USING (game_url)
WHERE game_url <> ''
GROUP BY game_url
