-- uses: player_game_facts
WITH moves AS (
    SELECT
        *,
        row_number() OVER career AS line_no,
        team IS DISTINCT FROM lag(team) OVER career AS moved
    FROM player_game_facts
    WHERE match_date IS NOT NULL
    WINDOW career AS (PARTITION BY player_name ORDER BY match_date, game_url, team)
),
stints AS (
    SELECT
        player_name, stint_no, team, count(*) AS games,
        min(match_date) AS first_game, max(match_date) AS last_game
    FROM (
        SELECT
            *,
            count(*) FILTER (moved) OVER (PARTITION BY player_name ORDER BY line_no) AS stint_no
        FROM moves
    )
    GROUP BY ALL
)
SELECT *, lead(first_game) OVER in_turn AS valid_to, lead(team) OVER in_turn AS next_team
FROM stints
WINDOW in_turn AS (PARTITION BY player_name ORDER BY stint_no)
