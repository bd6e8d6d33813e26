WITH records AS $_staged_records
SELECT table_name,
       (SELECT count(DISTINCT file_name) FROM staged_lines
        WHERE regexp_matches(file_name, t.table_name || '.*\.csv')) AS file_count,
       (SELECT count(*) - count(reason) FROM records r WHERE r.table_name = t.table_name) AS row_count,
       (SELECT count(reason) FROM records r WHERE r.table_name = t.table_name) AS rejected_count
FROM (VALUES ('store_master'), ('product_master'), ('customer_master'), ('pos_transactions'), ('inventory'))
    AS t(table_name)
