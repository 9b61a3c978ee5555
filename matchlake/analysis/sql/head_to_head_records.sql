-- uses: team_game_facts
SELECT
    team AS team_a, opponent AS team_b,
    count(*) AS games,
    count(*) FILTER (win) AS wins_a,
    count(*) FILTER (NOT win) AS wins_b,
    avg(gold_diff) AS avg_gold_diff,
    min(match_date) AS first_meeting,
    max(match_date) AS last_meeting,
    last(if(win, team, opponent) ORDER BY match_date, game_url) FILTER (match_date IS NOT NULL)
        AS last_winner
FROM team_game_facts
WHERE team < opponent
GROUP BY team, opponent
