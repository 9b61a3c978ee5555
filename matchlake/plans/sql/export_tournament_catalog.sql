-- uses: load_tournaments
SELECT
    tournament_name, season, region,
    regexp_replace(tournament_name, '[\\/*?:"<>|]', '_', 'g') AS file_label,
    regexp_replace(tournament_name, '[^\pL\pN\pZ\s_.]', '', 'g') AS plain_name,
    printf('%d:%02d', floor(game_duration / 60)::BIGINT, (game_duration % 60 + 60) % 60)
        AS duration_text
FROM load_tournaments
