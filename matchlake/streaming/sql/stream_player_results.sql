-- uses: complete_records
WITH records AS (
    SELECT
        record_id, record_kind, epoch_us(scraped_at) AS micros,
        map_from_entries([
            (name, if(json_type(object, '/' || name) = 'VARCHAR', object ->> ('/' || name), NULL))
            FOR name IN ['game_url', 'team', 'player_name', 'champion', 'result']
        ]) AS strings,
        strings['game_url'] AS game_url,
        strings['team'] AS team
    FROM complete_records
)
SELECT
    player.record_id AS player_record_id, game.record_id AS game_record_id, game_url, team,
    player.strings['player_name'] AS player_name, player.strings['champion'] AS champion,
    game.strings['result'] AS result
FROM records AS player
JOIN records AS game USING (game_url, team)
WHERE player.record_kind = 'player_game' AND game.record_kind = 'game'
    AND game_url <> '' AND team <> ''
    AND player.micros - game.micros BETWEEN 0 AND 7200e6
