WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS place, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', 0, item_id, text FROM benchmark),
terms AS MATERIALIZED (
    SELECT kind, place, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
postings AS (
    SELECT place, id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY place) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE kind = 'document' GROUP BY place, id, term),
corpus AS (SELECT count(DISTINCT place) AS documents, sum(tf) AS length FROM postings),
scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2)::DOUBLE / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * documents) // length))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE kind = 'item') JOIN postings USING (term), corpus
    GROUP BY item_id, place, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
