WITH observed AS (
    SELECT *, count(*) FILTER (stock_quantity > 0) OVER pair AS spell, lead(inventory_date) OVER pair AS next_date
    FROM (SELECT DISTINCT store_id, product_id, inventory_date, stock_quantity FROM inventory WHERE stock_quantity IS NOT NULL)
    WINDOW pair AS (PARTITION BY store_id, product_id ORDER BY inventory_date)
), episodes AS (
    SELECT store_id, product_id, min(inventory_date) AS start_date, max(inventory_date) AS end_date,
           (end_date - start_date + 1)::INT AS out_days, last(next_date ORDER BY inventory_date) AS restocked_date
    FROM observed WHERE stock_quantity <= 0 GROUP BY store_id, product_id, spell
)
SELECT *, greatest(prior_quantity * out_days - 30 * sold_quantity, 0) / 30 AS lost_units
FROM (
    SELECT episodes.*,
           coalesce(sum(quantity) FILTER (start_date - transaction_date BETWEEN 1 AND 30), 0)::BIGINT AS prior_quantity,
           coalesce(sum(quantity) FILTER (transaction_date BETWEEN start_date AND end_date), 0)::BIGINT AS sold_quantity
    FROM episodes LEFT JOIN pos_transactions USING (store_id, product_id) GROUP BY ALL
)
