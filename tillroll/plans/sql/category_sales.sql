SELECT category_large, sum(sales_amount)::BIGINT AS sales_amount, sum(quantity)::BIGINT AS quantity,
       sum(sales_amount - quantity * cost_price)::BIGINT AS gross_profit
FROM $_last_month
GROUP BY ALL
