-- uses: player_champion_pools load_champ_roles
-- The role on whose champions each player has played most.
SELECT DISTINCT ON (player_name) player_name, primary_role AS position
FROM player_champion_pools
JOIN load_champ_roles ON champion_name = champion
GROUP BY player_name, primary_role
ORDER BY sum(games_played) DESC, primary_role
