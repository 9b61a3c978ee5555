-- uses: drafted_champions
WITH picks AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY champion) AS holding,
        count(DISTINCT (game_url, team)) OVER () AS all_drafts
    FROM drafted_champions
)
SELECT
    a.champion AS champion_a, b.champion AS champion_b,
    count(*) AS drafts,
    count(*) FILTER (a.win) AS wins,
    wins / drafts AS win_rate,
    drafts * a.all_drafts / (a.holding * b.holding) AS lift
FROM picks AS a
JOIN picks AS b USING (game_url, team)
WHERE a.champion < b.champion
GROUP BY a.champion, b.champion, a.holding, b.holding, a.all_drafts
