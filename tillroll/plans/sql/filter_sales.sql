SELECT t.*
FROM pos_transactions t JOIN customer_master USING (customer_id) JOIN product_master USING (product_id)
WHERE transaction_date BETWEEN DATE '2025-10-01' AND DATE '2026-09-30'
  AND gender = 'F'
  AND age_group IN ('30s', '40s', '50s')
  AND membership_tier IN ('plus', 'prime', 'royal')
  AND category_large IN ('青果', '惣菜', '飲みもの')
