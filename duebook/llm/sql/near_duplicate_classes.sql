WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT one.doc_id, two.doc_id AS other_id, count(*) AS shared
    FROM shingles AS one JOIN shingles AS two USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes AS one USING (doc_id) JOIN sizes AS two ON two.doc_id = other_id
    WHERE 100 * shared >= 90 * (one.n_shingles + two.n_shingles - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) OVER (PARTITION BY min(reached)) AS component_size
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
