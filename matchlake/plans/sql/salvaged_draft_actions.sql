-- uses: load_games parsed_lists
WITH entries AS (
    SELECT
        game_url, team, action,
        unnest(coalesce(
            items,
            [trim(piece, E'[]''" \t\n\f\r' || chr(11)) FOR piece IN string_split(text, ',')]
        )) AS champion,
        result IS NOT DISTINCT FROM 'WIN' AS win
    FROM (UNPIVOT load_games ON picks AS pick, bans AS ban INTO NAME action VALUE text)
    LEFT JOIN parsed_lists USING (text)
)
SELECT * FROM entries WHERE champion NOT IN ('', 'No ban')
