-- Per document, the words inside any ten-word window of a benchmark item, and the items that those belong to.
-- uses: lowered_documents
WITH corpus AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered_documents
), items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM benchmark
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[first:first + 9], ' ') AS phrase
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(first)
    WHERE len(words) > 0
), document_windows AS (
    SELECT doc_id, first, width, array_to_string(words[first:first + width - 1], ' ') AS phrase
    FROM (SELECT doc_id, words, unnest(generate_series(1, len(words))) AS first FROM corpus),
         (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + width)) AS place
        FROM document_windows JOIN item_windows USING (phrase, width)
    )
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM corpus LEFT JOIN hits USING (doc_id)
