WITH fetched AS (
    SELECT 'game' AS page_kind, fetched_at, http_status, html AS text FROM game_pages
    UNION ALL
    SELECT page_kind, fetched_at, http_status, body FROM listing_pages
)
SELECT
    page_kind,
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) AS fetches,
    count(*) FILTER ((http_status = 200 AND text <> '') IS NOT TRUE) AS failures,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    failures / fetches AS failure_rate
FROM fetched
GROUP BY page_kind, hour_start
