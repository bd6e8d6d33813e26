SELECT sales_month, category_large, category_medium,
       count(DISTINCT basket_id) AS basket_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(sales_amount)::BIGINT AS total_sales,
       count(DISTINCT customer_id) AS unique_customers,
       round(total_sales / basket_count)::BIGINT AS avg_basket_value
FROM $_product_lines
GROUP BY 1, 2, 3
