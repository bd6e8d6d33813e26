WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents),
triples AS (SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS a, unnest(w[2:]) AS b, unnest(w[3:]) AS c FROM words),
places AS (
    SELECT doc_id, place, CASE WHEN a || ' ' || b = 'cc by' THEN 'cc-by'
                               WHEN a || ' ' || b || ' ' || c = 'general public license' THEN 'gpl'
                               WHEN a || ' ' || b || ' ' || c = 'all rights reserved' THEN 'reserved' END AS label
    FROM triples WHERE label IS NOT NULL)
SELECT doc_id, any_value(len(w)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN places USING (doc_id) GROUP BY doc_id
