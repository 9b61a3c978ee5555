-- uses: typed_matches
SELECT DISTINCT ON (match_name, tournament, match_date) *
FROM typed_matches
ORDER BY ALL NULLS FIRST
