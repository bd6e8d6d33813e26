SELECT table_name, file_name, line_text, reason FROM $_staged_records WHERE reason IS NOT NULL
