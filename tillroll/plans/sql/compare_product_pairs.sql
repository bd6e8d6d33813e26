WITH pairs AS (
    SELECT p.product_id, r.product_id AS rival_id, p.launch_date
    FROM product_master p JOIN product_master r ON p.category_small = r.category_small AND p.product_id <> r.product_id
), lines AS (
    SELECT sides.product_id, rival_id, customer_id, sales_amount, item = rival_id AS of_rival,
           transaction_date - launch_date BETWEEN -28 AND -1 AS early, transaction_date - launch_date BETWEEN 0 AND 27 AS late
    FROM (SELECT *, unnest([product_id, rival_id]) AS item FROM pairs) sides
    JOIN pos_transactions t ON t.product_id = item
), shoppers AS (
    SELECT product_id, rival_id, customer_id IN (SELECT customer_id FROM customer_master) AS known,
           bool_or(NOT of_rival) AS own, bool_or(of_rival) AS rival,
           bool_or(of_rival AND early) AND bool_or(NOT of_rival AND late) AND NOT bool_or(of_rival AND late) AS switched,
           sum(sales_amount) FILTER (of_rival AND early) AS rival_early, sum(sales_amount) FILTER (of_rival AND late) AS rival_late,
           sum(sales_amount) FILTER (NOT of_rival AND late) AS own_late
    FROM lines GROUP BY product_id, rival_id, customer_id
)
SELECT product_id, rival_id, count(*) FILTER (known AND own AND rival) AS both_buyers,
       count(*) FILTER (known AND NOT rival) AS product_only, count(*) FILTER (known AND NOT own) AS rival_only, launch_date,
       if(launch_date IS NULL, NULL, coalesce(sum(rival_early), 0))::BIGINT AS rival_sales_before,
       if(launch_date IS NULL, NULL, coalesce(sum(rival_late), 0))::BIGINT AS rival_sales_after,
       if(launch_date IS NULL, NULL, coalesce(sum(own_late), 0))::BIGINT AS product_sales_after,
       if(launch_date IS NULL, NULL, count(*) FILTER (known AND switched)) AS switched_buyers
FROM pairs LEFT JOIN shoppers USING (product_id, rival_id) GROUP BY product_id, rival_id, launch_date
