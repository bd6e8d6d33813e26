SELECT transaction_date, sum(sales_amount)::BIGINT AS sales_amount, sum(quantity)::BIGINT AS quantity
FROM $_last_month
GROUP BY ALL
