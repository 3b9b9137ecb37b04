-- Counts the overlap of every two documents that share a shingle. Ids must be unique.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word,
        generate_subscripts(words, 1) AS place FROM worded)
    QUALIFY place <= greatest(n - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingled WHERE shingled.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, count(*) AS group_size, doc_id = component_id AS kept
FROM reached GROUP BY doc_id
