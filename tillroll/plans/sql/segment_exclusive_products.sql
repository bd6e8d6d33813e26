WITH lines AS $_customer_lines
SELECT store_id, product_id, product_name, category_large, count(DISTINCT customer_id) AS buyer_count,
       sum(sales_amount)::BIGINT AS total_sales
FROM lines ANTI JOIN (SELECT * FROM lines WHERE membership_tier = 'basic') USING (store_id, product_id)
WHERE membership_tier = 'royal'
GROUP BY ALL
