-- uses: team_game_facts
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY team ORDER BY match_date, game_url) AS game_no,
        game_no - row_number() OVER (PARTITION BY team, win ORDER BY match_date, game_url) AS island
    FROM team_game_facts
    WHERE match_date IS NOT NULL
),
streaks AS (
    SELECT
        *,
        if(win, 1, -1) * row_number() OVER (PARTITION BY team, win, island ORDER BY game_no) AS run
    FROM islands
)
SELECT
    team, game_url, match_date,
    game_no - 1 AS games_before,
    avg(win::INTEGER) OVER last_ten AS recent_win_rate,
    avg(gold_diff) OVER last_ten AS recent_gold_diff,
    coalesce(last(run) OVER last_ten, 0) AS streak,
    (match_date - last(match_date) OVER last_ten)::INTEGER AS rest_days
FROM streaks
WINDOW last_ten AS (PARTITION BY team ORDER BY game_no ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
