SELECT day_of_week, count(DISTINCT customer_id) AS customer_count, count(DISTINCT basket_id) AS basket_count,
       sum(sales_amount)::BIGINT AS total_sales, round(total_sales / basket_count)::BIGINT AS avg_basket_value
FROM $_customer_lines
GROUP BY 1
