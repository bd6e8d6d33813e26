WITH windows AS (
    SELECT *,
           (SELECT coalesce(sum(sales_amount), 0)::BIGINT FROM pos_transactions
            WHERE product_id = incumbent_id AND launch_date - transaction_date BETWEEN 1 AND 28) AS sales_before,
           (SELECT coalesce(sum(sales_amount), 0)::BIGINT FROM pos_transactions
            WHERE product_id = incumbent_id AND transaction_date - launch_date BETWEEN 0 AND 27) AS sales_after,
           (SELECT coalesce(sum(sales_amount), 0)::BIGINT FROM pos_transactions
            WHERE product_id = new_product_id AND transaction_date - launch_date BETWEEN 0 AND 27) AS new_product_sales
    FROM $_brand_extensions
    WHERE launch_date IS NOT NULL
)
SELECT new_product_id, incumbent_id, launch_date, sales_before, sales_after, sales_after - sales_before AS sales_change,
       100 * sales_change / nullif(sales_before, 0) AS change_pct, new_product_sales
FROM windows
