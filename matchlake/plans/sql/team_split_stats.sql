-- uses: team_season_stats
SELECT * FROM team_season_stats WHERE split IS DISTINCT FROM 'ALL'
