-- What each document keeps once every 50 words that a smaller id also has in a row are removed.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT
        doc_id,
        generate_subscripts(words, 1) AS place,
        unnest(words) AS word,
        unnest([array_to_string(words[n:n + 49], ' ') FOR n IN range(1, len(words) - 48)]) AS passage
    FROM split
),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM places
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents
LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
