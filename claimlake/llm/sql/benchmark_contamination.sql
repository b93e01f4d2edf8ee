WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), occurrences AS (
    SELECT d.id AS doc_id, i.id AS item_id, d.place, 10 AS size
    FROM ahead d JOIN ahead i USING (run)
    WHERE d.side = 'document' AND i.side = 'item' AND len(run) = 10
    UNION ALL
    SELECT d.id, i.id, d.place, i.n_words
    FROM ahead d JOIN ahead i ON d.word = i.word AND d.run[:i.n_words] = i.run
    WHERE d.side = 'document' AND i.side = 'item' AND i.n_words < 10 AND i.place = 1
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM occurrences)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = doc_id
WHERE side = 'document'
