-- uses: latest_player_records load_champ_roles
SELECT
    champion, primary_role, count(*) AS games,
    coalesce(sum(COLUMNS(['kills', 'deaths', 'assists'])), 0)::BIGINT
FROM latest_player_records
LEFT JOIN load_champ_roles ON champion_name = champion
WHERE champion NOT IN ('', 'None')
GROUP BY champion, primary_role
