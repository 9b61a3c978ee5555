-- The places where each document names one of the four commonest licences.
WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM documents
),
phrases(label, phrase) AS (
    VALUES
        ('gpl', ['gnu', 'general', 'public', 'license']),
        ('apache', ['apache', 'license']),
        ('cc-by', ['cc', 'by']),
        ('mit', ['mit', 'license'])
),
places AS (
    SELECT
        doc_id,
        generate_subscripts(words, 1) - 1 AS place,
        unnest([words[n:n + 3] FOR n IN range(1, len(words) + 1)]) AS onwards
    FROM split
),
mentions AS (
    SELECT doc_id, place, label
    FROM places
    JOIN phrases ON onwards[1] = phrase[1] AND onwards[1:len(phrase)] = phrase
)
SELECT
    doc_id,
    len(words) AS n_words,
    count(place) AS n_base,
    min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split
LEFT JOIN mentions USING (doc_id)
GROUP BY doc_id, n_words
