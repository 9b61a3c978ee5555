SELECT DISTINCT ON (tournament_name, season, region)
    trname AS tournament_name,
    region,
    season,
    TRY_CAST(regexp_extract(nbgames, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS number_of_games,
    TRY_CAST(regexp_extract(avgtime, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS game_duration,
    TRY_CAST(regexp_extract(firstgame, '^\d{4}-\d\d-\d\d$') AS DATE) AS first_game,
    TRY_CAST(regexp_extract(lastgame, '^\d{4}-\d\d-\d\d$') AS DATE) AS last_game,
    extras
FROM raw_tournaments
WHERE trname <> ''
ORDER BY ALL NULLS FIRST
