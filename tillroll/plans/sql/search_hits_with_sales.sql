WITH sold AS (SELECT product_id, coalesce(sum(sales_amount), 0) AS sales FROM pos_transactions GROUP BY ALL)
SELECT request_id, count(product_id) AS matched_products, count(sales) AS selling_products,
       coalesce(sum(sales), 0)::BIGINT AS total_sales,
       first(product_id ORDER BY sales DESC, product_id) FILTER (sales IS NOT NULL) AS top_product_id
FROM search_requests
LEFT JOIN $keyword_product_search USING (request_id)
LEFT JOIN sold USING (product_id)
GROUP BY ALL
