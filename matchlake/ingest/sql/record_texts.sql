-- uses: complete_records
-- Complete records with a map of their fields as the raw tables spell them.
SELECT
    record_id, record_kind, scraped_at,
    map(json_keys(object), [
        CASE json_type(object, '/' || name)
            WHEN 'NULL' THEN 'None'
            WHEN 'BOOLEAN' THEN if((object ->> ('/' || name)) = 'true', 'True', 'False')
            WHEN 'ARRAY' THEN concat('[', array_to_string([
                if(contains(item, ''''), '"' || item || '"', $$'$$ || item || $$'$$)
                FOR item IN TRY_CAST(json_extract(object, '/' || name) AS VARCHAR[])
            ], ', '), ']')
            ELSE object ->> ('/' || name)
        END
        FOR name IN json_keys(object)
    ]) AS fields
FROM complete_records
