-- uses: load_player_games
SELECT
    * EXCLUDE (team, extras),
    round(((kills::BIGINT + assists) / if(deaths = 0, 1, deaths))::DECIMAL(30, 11), 2)::DOUBLE
        AS kda_calc
FROM load_player_games
