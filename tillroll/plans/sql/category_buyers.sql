SELECT category_large, count(DISTINCT customer_id) AS buyer_count, sum(sales_amount)::BIGINT AS total_sales,
       round(total_sales / buyer_count)::BIGINT AS sales_per_customer
FROM $_customer_lines
GROUP BY 1
