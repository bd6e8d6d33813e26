WITH favourites AS (
    SELECT customer_id, first(category_large ORDER BY lines DESC, category_large) AS most_purchased_category
    FROM (SELECT customer_id, category_large, count(*) AS lines FROM $_product_lines GROUP BY ALL)
    GROUP BY ALL
)
SELECT customer_id, gender, age_group, prefecture, membership_tier, family_size, has_children, occupation,
       count(DISTINCT basket_id) AS visit_count,
       count(*) AS total_items_purchased,
       sum(sales_amount)::BIGINT AS total_spend,
       round(sum(sales_amount) / count(DISTINCT basket_id))::BIGINT AS avg_basket_value,
       min(transaction_date) AS first_purchase_date,
       max(transaction_date) AS last_purchase_date,
       (max(transaction_date) - min(transaction_date))::INT AS active_days,
       count(DISTINCT category_large) AS category_breadth,
       most_purchased_category
FROM $_customer_lines JOIN favourites USING (customer_id)
GROUP BY ALL
