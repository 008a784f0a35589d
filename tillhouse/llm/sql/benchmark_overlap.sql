WITH texts AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), words AS (
    SELECT * EXCLUDE words, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS total
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
), item_windows AS (
    SELECT item_id::VARCHAR AS item, run
    FROM runs
    WHERE doc_id IS NULL AND (place = 1 OR place + 9 <= total)
), document_windows AS (
    SELECT doc_id, place, run[:size] AS run
    FROM runs, (SELECT DISTINCT len(run) AS size FROM item_windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(run))) AS place
    FROM document_windows JOIN item_windows USING (run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
