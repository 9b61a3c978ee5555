-- uses: load_players
WITH periods AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(season, '^S([0-9]{1,9})$', 1) AS INTEGER) AS season_no,
        list_position(['Pre-Season', 'Winter', 'Spring', 'Summer'], split) AS split_no,
        if(games > 0, games, NULL) AS played
    FROM load_players
)
SELECT
    player_id,
    first(player_name ORDER BY season_no DESC, split_no DESC, player_name, season) AS player_name,
    first(country ORDER BY season_no DESC, split_no DESC, player_name, season) AS country,
    count(DISTINCT player_name) AS names,
    min(season_no) AS first_season,
    max(season_no) AS last_season,
    coalesce(sum(played), 0)::BIGINT AS games,
    sum(winrate * played) / sum(played) FILTER (winrate IS NOT NULL) AS winrate,
    sum(kda::DOUBLE * played) / sum(played) FILTER (kda IS NOT NULL) AS kda
FROM periods
WHERE player_id IS NOT NULL AND season_no IS NOT NULL AND split_no IS NOT NULL
GROUP BY player_id
