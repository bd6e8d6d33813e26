SELECT count(*) AS row_count, count(DISTINCT (sales_date, category_medium)) AS key_count, min(sales_date) AS min_date,
       max(sales_date) AS max_date, count(DISTINCT category_medium) AS category_count
FROM $refresh_feature_table
