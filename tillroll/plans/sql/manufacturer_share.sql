SELECT *, round(10000 * total_sales / nullif(sum(total_sales) OVER whole, 0)) / 100 AS sales_share_pct
FROM (
    SELECT category_large, category_medium, manufacturer_name, sales_month,
           sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity
    FROM $_product_lines
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY category_large, sales_month)
