-- uses: draft_pieces
SELECT game_url, team, result, champion, slot AS ban_order
FROM draft_pieces
WHERE action = 'ban'
