SELECT *,
       ntile(5) OVER (ORDER BY recency DESC, customer_id)::INT AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_id)::INT AS f_score,
       ntile(5) OVER (ORDER BY monetary NULLS FIRST, customer_id)::INT AS m_score
FROM (
    SELECT customer_id, (DATE '2026-09-30' - max(transaction_date))::INT AS recency,
           count(DISTINCT basket_id) AS frequency, sum(sales_amount)::BIGINT AS monetary
    FROM $_customer_lines
    GROUP BY ALL
)
