-- One row per token occurrence in each distinct description or search text.
WITH texts AS (
    SELECT product_description AS text FROM product_master
    UNION SELECT product_description FROM description_updates
    UNION SELECT query_text FROM search_requests
), japanese AS (
    SELECT text, unnest(regexp_extract_all(text, '[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]+')) AS run FROM texts
)
SELECT text, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS token FROM texts
UNION ALL
SELECT text, substr(run, unnest(range(1, greatest(length(run), 2))), 2) FROM japanese
