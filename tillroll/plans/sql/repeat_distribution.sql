WITH buyers AS (SELECT count(DISTINCT basket_id) AS visits FROM $_customer_lines GROUP BY customer_id)
SELECT CASE WHEN visits = 1 THEN '1_Once'
            WHEN visits <= 3 THEN '2_2to3'
            WHEN visits <= 5 THEN '3_4to5'
            WHEN visits <= 10 THEN '4_6to10'
            ELSE '5_11plus' END AS purchase_segment,
       count(*) AS customer_count,
       round(1000 * count(*) / (SELECT count(*) FROM buyers)) / 10 AS percentage
FROM buyers
GROUP BY 1
