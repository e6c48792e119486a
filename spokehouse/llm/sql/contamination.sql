WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS n,
        unnest([array_to_string(words[i:i + n - 1], ' ')
            FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM worded WHERE kind = 'item' AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ')
            FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT n FROM item_windows) WHERE kind = 'document'
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM document_windows JOIN item_windows USING (n, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id
WHERE kind = 'document'
