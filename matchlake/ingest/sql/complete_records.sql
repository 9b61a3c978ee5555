-- Each record whose payload is a JSON object, once.
SELECT DISTINCT record_id, record_kind, scraped_at, TRY_CAST(payload AS JSON) AS object
FROM scraped_records
WHERE json_type(object) = 'OBJECT'
