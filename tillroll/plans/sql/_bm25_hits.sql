-- The ten best of "described" (product_id, text), which the including statement defines, for each request.
WITH tokens AS $_tokens,
postings AS (
    SELECT product_id, token, count(*) AS tf, sum(count(*)) OVER (PARTITION BY product_id) AS dl,
           count(*) OVER (PARTITION BY token) AS df
    FROM described JOIN tokens USING (text)
    GROUP BY 1, 2
), weights AS (
    SELECT product_id, token,
           ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / (length / n))) AS weight
    FROM (SELECT *, count(DISTINCT product_id) OVER () AS n, sum(tf) OVER () AS length FROM postings)
), scores AS (
    SELECT request_id, product_id, sum(weight) AS score
    FROM (SELECT DISTINCT request_id, token FROM search_requests JOIN tokens ON text = query_text)
    JOIN weights USING (token)
    GROUP BY ALL
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, product_id)::INT AS hit_rank,
       product_id, score
FROM scores SEMI JOIN $_allowed_products USING (request_id, product_id)
QUALIFY hit_rank <= 10
