-- uses: draft_actions game_context
WITH seen AS (
    SELECT DISTINCT patch, game_url, champion
    FROM draft_actions
    JOIN game_context USING (game_url)
    WHERE regexp_full_match(patch, '[0-9]{1,9}\.[0-9]{1,9}')
),
grid AS (
    SELECT patch, total, unnest((SELECT list(DISTINCT champion) FROM seen)) AS champion
    FROM (SELECT patch, count(DISTINCT game_url) AS total FROM seen GROUP BY patch)
),
shares AS (
    SELECT patch, champion, count(game_url) / total AS presence
    FROM grid
    LEFT JOIN seen USING (patch, champion)
    GROUP BY patch, champion, total
)
SELECT
    *,
    lag(patch) OVER by_patch AS previous_patch,
    presence - lag(presence) OVER by_patch AS presence_change
FROM shares
WINDOW by_patch AS (PARTITION BY champion ORDER BY string_split(patch, '.')::INTEGER[], patch)
