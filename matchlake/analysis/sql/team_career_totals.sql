-- uses: load_teams
SELECT
    team_name,
    count(DISTINCT season) AS seasons,
    sum(games)::BIGINT AS games,
    sum(winrate * games) / sum(games) FILTER (winrate IS NOT NULL) AS winrate,
    sum(gpm::DOUBLE * games) / sum(games) FILTER (gpm IS NOT NULL) AS gpm,
    sum(game_duration::DOUBLE * games) / sum(games) FILTER (game_duration IS NOT NULL)
        AS game_duration
FROM load_teams
WHERE games > 0 AND split IS DISTINCT FROM 'ALL'
GROUP BY team_name
