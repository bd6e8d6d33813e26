SELECT coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT basket_id) AS basket_count,
       coalesce(sum(sales_amount - quantity * cost_price), 0)::BIGINT AS gross_profit,
       coalesce(100 * gross_profit / nullif(total_sales, 0), 0) AS gross_margin,
       coalesce(total_sales / nullif(basket_count, 0), 0) AS avg_basket
FROM $_last_month
