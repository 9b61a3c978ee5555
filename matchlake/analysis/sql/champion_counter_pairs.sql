-- uses: drafted_champions team_game_facts
SELECT
    own.champion, enemy.champion AS enemy_champion,
    count(*) AS games,
    count(*) FILTER (game.win) AS wins,
    wins / games AS win_rate,
    avg(gold_diff) AS avg_gold_diff,
    bool_or(own.primary_role = enemy.primary_role) IS TRUE AS same_role
FROM team_game_facts AS game
JOIN drafted_champions AS own ON own.game_url = game.game_url AND own.team = game.team
JOIN drafted_champions AS enemy ON enemy.game_url = game.game_url AND enemy.team = game.opponent
GROUP BY own.champion, enemy.champion
