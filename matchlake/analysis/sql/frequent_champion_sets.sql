-- uses: drafted_champions
WITH lists AS (
    SELECT list(champion ORDER BY champion) AS picked, win, count(*) OVER () AS all_drafts
    FROM drafted_champions
    GROUP BY game_url, team, win
),
subsets AS (
    SELECT *, [name FOR name, place IN picked IF (mask >> (place - 1)) & 1 = 1] AS members
    FROM (SELECT *, unnest(range(1::BIGINT << len(picked))) AS mask FROM lists)
)
SELECT
    array_to_string(members, ' + ') AS champions, len(members)::INTEGER AS set_size,
    count(*) AS drafts, count(*) FILTER (win) AS wins
FROM subsets
WHERE len(members) >= 2
GROUP BY members, all_drafts
HAVING drafts >= 3 AND drafts * 2000 >= all_drafts
