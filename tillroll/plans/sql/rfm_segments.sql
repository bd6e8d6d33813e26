SELECT CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'VIP'
            WHEN r_score >= 4 AND (f_score >= 3 OR m_score >= 3) THEN 'Loyal'
            WHEN r_score >= 3 THEN 'Active'
            WHEN r_score >= 2 THEN 'At_Risk'
            ELSE 'Churned' END AS rfm_segment,
       count(*) AS customer_count,
       round(10 * sum(recency) / count(*)) / 10 AS avg_recency,
       round(10 * sum(frequency) / count(*)) / 10 AS avg_frequency,
       round(sum(monetary) / count(monetary))::BIGINT AS avg_monetary
FROM $rfm_scores
GROUP BY 1
