-- Every well-formed list text of the raw tables, with its elements.
WITH texts AS (
    SELECT game_urls AS text FROM raw_matches
    UNION
    SELECT unnest([picks, bans, dragon_types]) FROM raw_games
),
patterns AS (
    SELECT text, $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$ AS item FROM texts
)
SELECT
    text,
    [
        regexp_replace(quoted[2:-2], $$\\(['"\\])$$, '\1', 'g')
        FOR quoted IN regexp_extract_all(text, item)
    ] AS items
FROM patterns
WHERE regexp_full_match(text, replace('\s*\[\s*(ITEM\s*(,\s*ITEM\s*)*)?\]\s*', 'ITEM', item))
