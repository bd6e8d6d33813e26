SELECT *, round(10000 * total_sales / nullif(sum(total_sales) OVER whole, 0)) / 100 AS share_pct
FROM (
    SELECT category_small, sales_month, manufacturer_name, sum(sales_amount)::BIGINT AS total_sales
    FROM $_product_lines
    WHERE category_small IS NOT NULL
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY category_small, sales_month)
