-- uses: team_game_facts
WITH held AS (
    SELECT
        own.season, own.region, own.win,
        unnest([
            if(own.side = 'blue' AND other.side = 'red', 'blue_side', NULL),
            if(own.first_blood AND NOT other.first_blood, 'first_blood', NULL),
            if(own.first_tower AND NOT other.first_tower, 'first_tower', NULL),
            if(own.dragons > other.dragons, 'more_dragons', NULL),
            if(own.barons > other.barons, 'more_barons', NULL)
        ]) AS advantage
    FROM team_game_facts AS own
    JOIN team_game_facts AS other ON other.game_url = own.game_url AND other.team = own.opponent
)
SELECT
    season, region, advantage, count(*) AS games, count(*) FILTER (win) AS wins,
    wins / games AS win_rate
FROM held
WHERE advantage IS NOT NULL
GROUP BY season, region, advantage
