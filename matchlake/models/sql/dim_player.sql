-- uses: player_positions load_players
SELECT DISTINCT ON (player_name) md5(player_name) AS player_key, player_name, country, position
FROM player_positions
LEFT JOIN load_players USING (player_name)
ORDER BY season DESC NULLS LAST, country NULLS FIRST
