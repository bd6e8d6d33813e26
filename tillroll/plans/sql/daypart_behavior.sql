SELECT CASE WHEN transaction_time < 10 * 3600 THEN 'Morning'
            WHEN transaction_time < 14 * 3600 THEN 'Noon'
            WHEN transaction_time < 18 * 3600 THEN 'Afternoon'
            ELSE 'Evening' END AS time_slot,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT basket_id) AS basket_count,
       sum(sales_amount)::BIGINT AS total_sales
FROM $_customer_lines
GROUP BY 1
