SELECT
    name AS team_name, season, split, measure,
    TRY_CAST(regexp_extract(
        if(len(string_split(text, ':')) = 2, replace(text, ':', ''), text),
        '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$', 1
    ) AS DOUBLE) AS measure_value
FROM raw_teams
UNPIVOT INCLUDE NULLS (
    text FOR measure IN (COLUMNS(* EXCLUDE (name, season, region, split, extras)))
)
WHERE name <> ''
