SELECT root_id, count(*) FILTER (level = 1) AS level1_edges, count(*) FILTER (level = 2) AS level2_edges,
       count(*) FILTER (level = 3) AS level3_edges, sum(shared)::BIGINT AS total_co_purchase
FROM $_tree_edges
GROUP BY ALL
