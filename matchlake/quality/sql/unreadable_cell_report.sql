WITH cells AS (
    SELECT 'raw_tournaments' AS table_name, column_name, text
    FROM raw_tournaments
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (nbgames, avgtime, firstgame, lastgame))
    UNION ALL
    SELECT 'raw_players', column_name, text
    FROM raw_players
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (name, link, country, season, split, extras)))
    )
    UNION ALL
    SELECT 'raw_teams', column_name, text
    FROM raw_teams
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (COLUMNS(* EXCLUDE (name, season, region, split, extras)))
    )
    UNION ALL
    SELECT 'raw_matches', column_name, text
    FROM raw_matches UNPIVOT INCLUDE NULLS (text FOR column_name IN (match_date, bo))
    UNION ALL
    SELECT 'raw_games', column_name, text
    FROM raw_games
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (kills, towers, dragons, barons, gold))
    UNION ALL
    SELECT 'raw_player_games', column_name, text
    FROM raw_player_games
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (game_number, kills, deaths, assists, cs))
),
classified AS (
    SELECT
        *,
        [
            TRY_CAST(regexp_extract(piece, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)::BIGINT
            FOR piece IN string_split(text, ':')
        ] AS numbers,
        CASE
            WHEN column_name IN ('firstgame', 'lastgame', 'match_date')
                THEN TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
            WHEN column_name = 'gameduration' AND len(numbers) > 1
                THEN TRY_CAST(numbers[1] * 60 + numbers[2] AS INTEGER) IS NOT NULL
            WHEN column_name = 'gold' AND regexp_full_match(text, '-?[0-9]+\.?[0-9]*\n?k')
                THEN abs(TRY_CAST(text[:-2] AS DOUBLE)) * 1000 < 2 ** 31
            WHEN column_name IN ('nbgames', 'avgtime', 'gameduration', 'gold')
                THEN len(numbers) = 1 AND numbers[1] IS NOT NULL
            WHEN table_name IN ('raw_players', 'raw_teams')
                AND column_name NOT IN ('games', 'penta_kills', 'solo_kills')
                THEN regexp_full_match(
                    replace(
                        text, if(regexp_matches(column_name, 'rate|kp|_pct|percent'), '%', ''), ''
                    ),
                    '-?[0-9]+\.?[0-9]*\n?'
                )
            ELSE TRY_CAST(regexp_extract(text, '^(-?[0-9]+)\n?$', 1) AS INTEGER) IS NOT NULL
        END AS readable,
        coalesce(text, '') IN ('', '-', 'None') AS blank
    FROM (SELECT *, count(*) AS times FROM cells GROUP BY ALL)
)
SELECT
    table_name, column_name,
    sum(if(blank, times, 0))::BIGINT AS blank_cells,
    sum(if(readable, times, 0))::BIGINT AS readable_cells,
    sum(if(blank OR readable, 0, times))::BIGINT AS unreadable_cells,
    first(text ORDER BY times DESC, text) FILTER (NOT (blank OR readable)) AS top_unreadable
FROM classified
GROUP BY ALL
