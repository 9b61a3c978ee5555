-- uses: record_texts
-- The newest valid player record of each key, typed like the staging table.
SELECT DISTINCT ON (game_url, game_number, player_name, team)
    coalesce(fields['game_url'], '') AS game_url,
    TRY_CAST(regexp_extract(fields['game_number'], '^(-?[0-9]+)\n?$', 1) AS INTEGER) AS game_number,
    coalesce(fields['player_name'], '') AS player_name,
    coalesce(fields['team'], '') AS team,
    coalesce(fields['team_side'], '') AS team_side,
    coalesce(fields['champion'], '') AS champion,
    TRY_CAST(regexp_extract(fields['kills'], '^(-?[0-9]+)\n?$', 1) AS INTEGER) AS kills,
    TRY_CAST(regexp_extract(fields['deaths'], '^(-?[0-9]+)\n?$', 1) AS INTEGER) AS deaths,
    TRY_CAST(regexp_extract(fields['assists'], '^(-?[0-9]+)\n?$', 1) AS INTEGER) AS assists,
    TRY_CAST(regexp_extract(fields['cs'], '^(-?[0-9]+)\n?$', 1) AS INTEGER) AS cs,
    record_id
FROM record_texts
WHERE record_kind = 'player_game' AND '' NOT IN (game_url, player_name, team)
ORDER BY scraped_at DESC, record_id DESC
