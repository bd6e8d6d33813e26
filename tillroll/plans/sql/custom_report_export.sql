SELECT age_group, gender, sum(sales_amount)::BIGINT AS total_sales, count(DISTINCT customer_id) AS customer_count,
       count(*) AS tx_count
FROM $_report_lines
GROUP BY ALL
ORDER BY age_group DESC NULLS LAST, gender NULLS LAST
LIMIT 100
