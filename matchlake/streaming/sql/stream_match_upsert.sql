-- uses: load_matches record_texts
WITH versions AS (
    SELECT * EXCLUDE (extras), NULL::BIGINT AS record_id, NULL AS scraped_at FROM load_matches
    UNION ALL
    SELECT
        fields['match_name'], coalesce(fields['tournament'], ''), coalesce(fields['match_url'], ''),
        coalesce(fields['team1'], ''), coalesce(fields['team2'], ''),
        coalesce(fields['winner'], ''), coalesce(fields['loser'], ''),
        coalesce(fields['score'], ''),
        coalesce(fields['match_type'], ''), coalesce(fields['patch'], ''),
        TRY_CAST(regexp_extract(fields['match_date'], '^\d{4}-\d\d-\d\d$') AS DATE),
        TRY_CAST(regexp_extract(fields['bo'], '^(-?[0-9]+)\n?$', 1) AS INTEGER),
        coalesce(fields['game_urls'], ''), record_id, scraped_at
    FROM record_texts
    WHERE record_kind = 'match' AND fields['match_name'] <> ''
)
SELECT DISTINCT ON (match_name, tournament, match_date) * EXCLUDE (scraped_at)
FROM versions
ORDER BY scraped_at DESC NULLS LAST, record_id DESC
