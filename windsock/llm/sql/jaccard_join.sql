-- Counts the common five-word runs of every pair of documents that has one.
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\pZ]+') AS words
    FROM documents
), ngrams AS MATERIALIZED (
    SELECT doc_id, unnest(own) AS ngram, len(own) AS size
    FROM (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 4, 1)),
            lambda n: coalesce(array_to_string(words[n + 1 : n + 5], ' '), '')
        )) AS own
        FROM split
    )
), links AS MATERIALIZED (
    SELECT ours.doc_id, theirs.doc_id AS other_id
    FROM ngrams AS ours JOIN ngrams AS theirs USING (ngram)
    GROUP BY ours.doc_id, theirs.doc_id, ours.size, theirs.size
    HAVING 5 * count(*) >= 4 * (ours.size + theirs.size - count(*))
), reached AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
