WITH typed AS (
    SELECT
        name AS player_name,
        TRY_CAST(regexp_extract(link, 'player-stats/([0-9]+)/', 1) AS BIGINT) AS player_id,
        link, country, season, split, extras,
        TRY_CAST(regexp_extract(
            COLUMNS(['games', 'penta_kills', 'solo_kills']), '^(-?[0-9]+)\n?$', 1
        ) AS INTEGER),
        TRY_CAST(regexp_extract(
            COLUMNS([
                'kda', 'avg_kills', 'avg_deaths', 'avg_assists', 'csm', 'gpm', 'dpm', 'vspm', 'wpm',
                'wcpm', 'vwpm', 'gd15', 'csd15', 'xpd15'
            ]),
            '^(-?[0-9]+\.?[0-9]*)\n?$', 1
        ) AS FLOAT),
        TRY_CAST(regexp_extract(
            replace(COLUMNS('^(winrate|kp|.*_pct)$'), '%', ''), '^(-?[0-9]+\.?[0-9]*)\n?$', 1
        ) AS DOUBLE) / 100
    FROM raw_players
    WHERE name <> ''
)
SELECT DISTINCT ON (player_name, player_id, season, split)
    player_name, player_id, link, country, season, split, games, winrate, kda, avg_kills,
    avg_deaths, avg_assists, csm, gpm, kp, dmg_pct, gold_pct, v_pct AS vision_pct, dpm, vspm, wpm,
    wcpm, vwpm, gd15, csd15, xpd15, fb_pct, fb_victim_pct, penta_kills, solo_kills, extras
FROM typed
ORDER BY ALL NULLS FIRST
