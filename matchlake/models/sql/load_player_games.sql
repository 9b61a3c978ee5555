SELECT DISTINCT ON (game_url, game_number, player_name, team) *
FROM (
    SELECT
        game_url,
        TRY_CAST(regexp_extract(game_number, '^(-?[0-9]+)\n?$', 1) AS INTEGER) AS game_number,
        player_name, team, team_side, champion,
        TRY_CAST(regexp_extract(
            COLUMNS(['kills', 'deaths', 'assists', 'cs']), '^(-?[0-9]+)\n?$', 1
        ) AS INTEGER),
        extras
    FROM raw_player_games
    WHERE game_url <> '' AND player_name <> '' AND team <> ''
)
ORDER BY ALL NULLS FIRST
