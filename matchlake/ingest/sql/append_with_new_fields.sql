-- uses: complete_records
WITH fields AS (
    SELECT *, count(*) OVER () AS total_rows, unnest(json_keys(object)) AS name
    FROM complete_records
    WHERE record_kind = 'player_game'
)
SELECT
    lower(name) AS column_name,
    min(date_trunc('week', make_timestamp(epoch_us(scraped_at))))::DATE AS first_week,
    count(DISTINCT record_id) FILTER (json_type(object, '/' || name) <> 'NULL') AS filled_rows,
    total_rows
FROM fields
GROUP BY ALL
