WITH lines AS $_customer_lines
SELECT segmentation, segment, subsegment,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT basket_id) AS purchase_count,
       sum(sales_amount)::BIGINT AS total_sales,
       round(total_sales / purchase_count)::BIGINT AS avg_basket_value,
       round(total_sales / customer_count)::BIGINT AS sales_per_customer,
       round(100 * purchase_count / customer_count) / 100 AS avg_frequency,
       round(10 * sum(quantity) / purchase_count) / 10 AS avg_items
FROM (
    SELECT 'gender_age' AS segmentation, gender AS segment, age_group AS subsegment, * FROM lines
    UNION ALL SELECT 'tier', membership_tier, NULL, * FROM lines
    UNION ALL SELECT 'age', age_group, NULL, * FROM lines
    UNION ALL SELECT 'prefecture', prefecture, NULL, * FROM lines
    UNION ALL SELECT 'occupation', occupation, NULL, * FROM lines
)
GROUP BY 1, 2, 3
