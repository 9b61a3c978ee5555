-- Raw matches that have a name, with their types.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(match_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS match_date,
    TRY_CAST(regexp_extract(bo, '^(-?[0-9]+)\n?$', 1) AS INTEGER) AS bo
)
FROM raw_matches
WHERE match_name <> ''
