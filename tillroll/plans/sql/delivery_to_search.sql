-- With the offline writer, which restates the facts of a prompt as a sentence.
WITH delivered AS (
    SELECT v[1] AS product_id, v[3] AS product_name, v[4] AS brand_name, v[5] AS manufacturer_name,
           v[6] AS category_large, v[7] AS category_medium, v[8] AS category_small, v[9]::BIGINT AS unit_price
    FROM $_staged_records
    WHERE table_name = 'product_master' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY file_name DESC, line_number DESC) = 1
), prompts AS (
    SELECT *, '商品名: ' || product_name || ' / ブランド: ' || coalesce(brand_name, '不明') || ' / メーカー: '
              || manufacturer_name || ' / カテゴリ: ' || category_large || '>' || coalesce(category_medium, '') || '>'
              || coalesce(category_small, '') || ' / 定価: ' || unit_price || '円' AS facts
    FROM (SELECT *, false AS is_delivered FROM product_master
          UNION ALL BY NAME SELECT *, true AS is_delivered FROM delivered)
)
SELECT product_id, product_name,
       CASE WHEN facts IS NULL THEN 'none'
            WHEN facts IN (SELECT facts FROM prompts WHERE NOT is_delivered) THEN 'stored'
            ELSE 'new' END AS reply_source,
       replace(replace(facts, ': ', 'は'), ' / ', '、') || 'です。' AS product_description,
       replace(replace(facts, ': ', 'は'), ' / ', '、') || 'です。' AS indexed_description
FROM prompts
WHERE is_delivered OR product_id NOT IN (SELECT product_id FROM delivered)
