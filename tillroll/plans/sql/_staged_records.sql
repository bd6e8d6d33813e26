-- Every staged record with its table, its values as text, and the reason for rejecting it, if any.
-- A layout lists each column's kind and size; "!" marks a required column.
WITH layouts(table_name, columns) AS (
    VALUES ('store_master', 'text5! text100! text10 text50 text20 number8 date'),
           ('product_master', 'text10! text13 text200! text100 text100! text50! text50 text50 number10 number10 '
                              || 'text20 text10 date text2000 flag'),
           ('customer_master', 'text10! text4 date text10 text10 text50 text20 date number2 flag text30'),
           ('pos_transactions', 'text20! text20! date! time text10! text5! text10! number5 number10 number10 '
                                || 'number10 text3'),
           ('inventory', 'date! text5! text10! number8 number8 number8 tenths date')
), lines AS (
    SELECT table_name, file_name, line_number, line_text, string_split(columns, ' ') AS kinds,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw,
           regexp_full_match(line_text || ',', '(("(?:[^"]|"")*"|[^",][^,]*|),)*') AS well_quoted
    FROM staged_lines JOIN layouts ON regexp_matches(file_name, table_name || '.*\.csv')
    WHERE line_number <> 1 AND trim(line_text, ' ') <> ''
), cells AS (
    SELECT *, regexp_extract(kinds[place], '[a-z]+') AS kind,
           try_cast(regexp_extract(kinds[place], '[0-9]+') AS INT) AS size,
           nullif(nullif(if(raw[place] LIKE '"%', replace(raw[place][2:-2], '""', '"'), raw[place]), ''), 'NULL')
               AS cell
    FROM (SELECT *, generate_subscripts(kinds, 1) AS place FROM lines)
)
SELECT table_name, file_name, line_number, line_text, list(cell ORDER BY place) AS v,
       CASE WHEN bool_or(NOT well_quoted OR len(raw) <> len(kinds)) THEN 'field_count'
            WHEN bool_or(cell IS NOT NULL AND NOT CASE kind
                WHEN 'number' THEN regexp_full_match(cell, '-?[0-9]+') AND length(ltrim(cell, '-')) <= size
                WHEN 'tenths' THEN regexp_full_match(cell, '-?[0-9]{1,4}(\.[0-9])?')
                WHEN 'date' THEN length(cell) = 10 AND try_cast(cell AS DATE)::VARCHAR IS NOT DISTINCT FROM cell
                WHEN 'time' THEN regexp_full_match(cell, '[0-9]{2}(:[0-5][0-9]){2}') AND cell < '24'
                WHEN 'flag' THEN lower(cell) IN ('true', 'false')
                ELSE true END) THEN 'bad_value'
            WHEN bool_or(cell IS NULL AND kinds[place] LIKE '%!') THEN 'missing_required'
            WHEN bool_or(kind = 'text' AND length(cell) > size) THEN 'too_long' END AS reason
FROM cells
GROUP BY table_name, file_name, line_number, line_text
