-- uses: load_matches parsed_lists
WITH scored AS (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(piece, '\s*') THEN 0
                ELSE TRY_CAST(regexp_extract(piece, '^\s*([+]?[0-9]+)\s*$', 1) AS INTEGER)
            END
            FOR piece IN string_split(score || '-', '-')[:2]
        ] AS pieces,
        if(list_count(pieces) = 2, pieces, [0, 0]) AS wins
    FROM load_matches
    LEFT JOIN parsed_lists ON text = game_urls
)
SELECT
    match_name, tournament, match_date, wins[1] AS team1_wins, wins[2] AS team2_wins,
    list_unique([url FOR url IN items IF url <> ''])::INTEGER AS games_listed,
    (games_listed = list_sum(wins)) IS TRUE AS games_agree,
    (winner = CASE sign(wins[1] - wins[2]) WHEN 1 THEN team1 WHEN -1 THEN team2 ELSE 'None' END)
        IS TRUE AS winner_agrees
FROM scored
