WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, words, unnest(range(1, len(words) + 1)) AS place FROM texts
), windows AS (
    SELECT id, least(len(words), 10) AS size, words[place:place + 9] AS phrase, words[place:] AS suffix
    FROM places
    WHERE is_item AND (place = 1 OR place + 9 <= len(words))
), phrases AS (
    SELECT id, place, words[place:place + size - 1] AS phrase
    FROM places, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT phrases.id, windows.id::VARCHAR AS item_id, unnest(range(place, place + size)) AS word,
           len(list_filter(range(len(suffix)), lambda n: suffix[:n + 1] = texts.words[place:place + n])) AS matched
    FROM phrases
    JOIN windows USING (phrase)
    JOIN texts ON texts.id = phrases.id AND NOT texts.is_item
)
SELECT id AS doc_id,
       len(words) AS n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated,
       coalesce(max(matched), 0) AS longest_match
FROM texts
LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id, len(words)
