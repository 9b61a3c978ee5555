-- uses: load_games
-- Picks and bans as the marts unpack and spell them.
WITH lists AS (
    SELECT *, string_split(regexp_replace(text, $$[\[\]'\s]$$, '', 'g'), ',') AS pieces
    FROM (UNPIVOT load_games ON picks AS pick, bans AS ban INTO NAME action VALUE text)
)
SELECT *
FROM (
    SELECT
        game_url, team, result, action,
        unnest(pieces) AS champion,
        generate_subscripts(pieces, 1)::INTEGER AS slot,
        (result IS NOT DISTINCT FROM 'WIN')::INTEGER AS win
    FROM lists
)
WHERE champion NOT IN ('', 'Noban')
