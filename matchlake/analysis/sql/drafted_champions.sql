-- uses: draft_actions
-- The distinct picks of each team in each game.
SELECT DISTINCT game_url, team, champion, win, primary_role
FROM draft_actions
WHERE action = 'pick'
