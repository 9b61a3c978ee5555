-- uses: draft_pieces
SELECT game_url, team, result, champion, slot AS pick_order, win
FROM draft_pieces
WHERE action = 'pick'
