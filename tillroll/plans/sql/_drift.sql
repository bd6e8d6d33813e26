-- Daily drift of "observed" (day, column_name, value, in_baseline), which the including statement defines.
WITH cuts AS (
    SELECT column_name, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM (
        SELECT column_name, list(value ORDER BY value) AS sorted
        FROM observed
        WHERE in_baseline AND value IS NOT NULL
        GROUP BY ALL
    )
), binned AS (
    SELECT observed.*, if(value IS NULL, -1, len([edge FOR edge IN edges IF edge < value])) AS own_bin,
           unnest(range(-1, len(edges) + 1)) AS bin
    FROM observed JOIN cuts USING (column_name)
), expected AS (
    SELECT column_name, bin, greatest(avg((own_bin = bin)::INT), 0.0001) AS e FROM binned WHERE in_baseline GROUP BY ALL
), actual AS (
    SELECT day, column_name, bin, count(*) AS row_count, greatest(avg((own_bin = bin)::INT), 0.0001) AS a
    FROM binned
    WHERE NOT in_baseline
    GROUP BY ALL
)
SELECT day, column_name, row_count, sum((a - e) * ln(a / e)) AS psi, sum(a * ln(a / e)) AS kl_divergence,
       CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'mild' ELSE 'critical' END AS drift_level
FROM actual JOIN expected USING (column_name, bin)
GROUP BY 1, 2, 3
