-- uses: load_matches
WITH outcomes AS (
    SELECT tournament, unnest([winner, loser]) AS team, unnest([true, false]) AS won
    FROM load_matches
    WHERE tournament <> '' AND winner <> loser
        AND winner NOT IN ('', 'None') AND loser NOT IN ('', 'None')
)
SELECT
    tournament, team,
    count(*) FILTER (won) AS wins,
    count(*) FILTER (NOT won) AS losses,
    wins / (wins + losses) AS win_rate,
    (rank() OVER (PARTITION BY tournament ORDER BY wins DESC, losses))::INTEGER AS place
FROM outcomes
GROUP BY tournament, team
