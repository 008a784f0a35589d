WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place = 1 OR place + 4 <= total
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM pairs JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
