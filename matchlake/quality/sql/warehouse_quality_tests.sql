-- uses: load_tournaments load_matches load_games load_player_games load_champ_roles
WITH units (test_name, holds) AS (
    SELECT 'tournament_name_unique', count(*) = 1 FROM load_tournaments GROUP BY tournament_name
    UNION ALL
    SELECT 'match_date_filled', match_date IS NOT NULL FROM load_matches
    UNION ALL
    SELECT 'match_has_tournament', tournament IN (SELECT tournament_name FROM load_tournaments)
    FROM load_matches
    UNION ALL
    SELECT 'game_two_teams', count(*) = 2 FROM load_games GROUP BY game_url
    UNION ALL
    SELECT 'game_one_winner', count(*) FILTER (result = 'WIN') = 1 FROM load_games GROUP BY game_url
    UNION ALL
    SELECT 'team_five_players', count(*) = 5 FROM load_player_games GROUP BY game_url, team
    UNION ALL
    SELECT 'player_has_game', [game_url, team] IN (SELECT [game_url, team] FROM load_games)
    FROM load_player_games
    UNION ALL
    SELECT 'side_accepted', team_side IN ('blue', 'red') FROM load_player_games
    UNION ALL
    SELECT 'champion_has_role', champion IN (SELECT champion_name FROM load_champ_roles)
    FROM load_player_games
)
SELECT
    test_name, count(*) AS checked, count(*) FILTER (holds IS NOT TRUE) AS failed,
    failed = 0 AS passed
FROM units
GROUP BY test_name
