-- uses: player_game_facts
WITH qualified AS (
    SELECT
        season, region, player_name, count(*) AS games,
        (sum(kills) + sum(assists)) / if(sum(deaths) = 0, 1, sum(deaths)) AS kda
    FROM player_game_facts
    WHERE COLUMNS(['season', 'region', 'kills', 'deaths', 'assists']) IS NOT NULL
    GROUP BY ALL
    HAVING games >= 10
)
SELECT
    season, region,
    (row_number() OVER (board ORDER BY kda DESC, games DESC, player_name))::INTEGER AS place,
    player_name, games, kda,
    median(kda) OVER board AS median_kda
FROM qualified
WINDOW board AS (PARTITION BY season, region)
QUALIFY place <= 10
