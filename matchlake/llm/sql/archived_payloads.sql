-- Each page's payload, and the page that it revisits if a smaller id has the same 100 bytes or more.
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id,
        payload_bytes >= 100 AND first_id < page_id AS revisits
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, first_id, NULL) AS refers_to
FROM payloads
