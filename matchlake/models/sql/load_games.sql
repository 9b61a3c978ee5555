WITH typed AS (
    SELECT
        team, game_url, result,
        TRY_CAST(regexp_extract(
            COLUMNS(['kills', 'towers', 'dragons', 'barons']), '^(-?[0-9]+)\n?$', 1
        ) AS INTEGER),
        coalesce(
            TRY_CAST(trunc(
                TRY_CAST(regexp_extract(gold, '^(-?[0-9]+\.?[0-9]*)\n?k$', 1) AS DECIMAL(30, 12))
                    * 1000
            ) AS INTEGER),
            TRY_CAST(regexp_extract(gold, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)
        ) AS gold,
        CASE WHEN first_blood NOT IN ('', 'None') THEN first_blood = 'True' END AS first_blood,
        CASE WHEN first_tower NOT IN ('', 'None') THEN first_tower = 'True' END AS first_tower,
        dragon_types, bans, picks, extras
    FROM raw_games
    WHERE team <> '' AND game_url <> ''
)
SELECT DISTINCT ON (team, game_url) *
FROM typed
ORDER BY ALL NULLS FIRST
