-- uses: load_players
SELECT * EXCLUDE (player_id, link, vision_pct, vspm, wpm, wcpm, vwpm, fb_victim_pct, extras)
FROM load_players
WHERE games >= 10
