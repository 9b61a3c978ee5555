-- uses: enriched_results
SELECT
    player_name, team, team_side, champion,
    count(*) AS games_played,
    sum(won)::BIGINT AS wins,
    round(avg(won)::DECIMAL(30, 11), 3)::DOUBLE AS win_rate,
    round(avg(COLUMNS('^(kills|deaths|assists)$'))::DECIMAL(30, 11), 2)::DOUBLE AS "avg_\1",
    round(avg(cs)::DECIMAL(30, 11), 1)::DOUBLE AS avg_cs,
    round(avg(kda)::DECIMAL(30, 11), 2)::DOUBLE AS avg_kda,
    max(match_date) AS last_played
FROM enriched_results
WHERE has_game AND season IN ('S15', 'S16')
GROUP BY ALL
