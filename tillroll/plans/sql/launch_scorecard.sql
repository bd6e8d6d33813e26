WITH lines AS (SELECT * FROM $_product_lines WHERE transaction_date - launch_date BETWEEN 0 AND 27),
reach AS (SELECT product_id, sum(sales_amount) AS sales, count(DISTINCT store_id) AS stores FROM lines GROUP BY ALL),
loyalty AS (
    SELECT product_id, count(*) AS customers, count(*) FILTER (visits >= 2) / count(*) AS rate
    FROM (SELECT product_id, customer_id, count(DISTINCT basket_id) AS visits FROM lines GROUP BY ALL)
    GROUP BY ALL
), cards AS (
    SELECT product_id, launch_date, coalesce(sales, 0)::BIGINT AS launch_sales, coalesce(customers, 0) AS buyers,
           coalesce(rate, 0) AS repeat_rate, coalesce(stores, 0) AS selling_stores
    FROM product_master LEFT JOIN reach USING (product_id) LEFT JOIN loyalty USING (product_id)
    WHERE is_new_product AND launch_date <= DATE '2026-09-30'
)
SELECT *,
       if((launch_sales >= median(launch_sales) OVER ())::INT
          + (repeat_rate >= median(repeat_rate) OVER ())::INT
          + (selling_stores >= median(selling_stores) OVER ())::INT >= 2, 'keep', 'review') AS verdict
FROM cards
