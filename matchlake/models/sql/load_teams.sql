WITH typed AS (
    SELECT
        name AS team_name, region, season, split, extras,
        TRY_CAST(regexp_extract(games, '^(-?[0-9]+)\n?$', 1) AS INTEGER) AS games,
        [
            TRY_CAST(regexp_extract(piece, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)::BIGINT
            FOR piece IN string_split(gameduration, ':')
        ] AS clock,
        TRY_CAST(regexp_extract(
            COLUMNS('^(kd|gdm|.*pm|.*pergame|towers.*|.*15)$'), '^(-?[0-9]+\.?[0-9]*)\n?$', 1
        ) AS FLOAT),
        TRY_CAST(regexp_extract(
            replace(COLUMNS('^(winrate|.*_pct|.*percent)$'), '%', ''), '^(-?[0-9]+\.?[0-9]*)\n?$', 1
        ) AS DOUBLE) / 100
    FROM raw_teams
    WHERE name <> ''
)
SELECT DISTINCT ON (team_name, season, split)
    team_name, region, season, split, games, winrate, kd AS kda, gpm, gdm,
    TRY_CAST(if(len(clock) > 1, clock[1] * 60 + clock[2], clock[1]) AS INTEGER) AS game_duration,
    first_pick_pct, blue_side_pct, killspergame AS kills_per_game, deathspergame AS deaths_per_game,
    towerskilled AS towers_killed, towerslost AS towers_lost, fbpercent AS fb_pct,
    ftpercent AS ft_pct, dragspergame AS drags_per_game, dragpercent AS drag_pct,
    vgpergame AS vg_per_game, heraldpercent AS herald_pct, avgdrags15 AS avg_drags15,
    tdat15 AS td_at15, gdat15 AS gd_at15, platespergame AS plates_per_game,
    baronpergame AS baron_per_game, baronpercent AS baron_pct, cspm, dpm, wpm,
    visionwardspm AS vision_wards_pm, wardsclearedpm AS wards_cleared_pm, extras
FROM typed
ORDER BY ALL NULLS FIRST
