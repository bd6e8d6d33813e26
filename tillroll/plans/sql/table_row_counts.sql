SELECT table_name, row_count FROM $check_constraints WHERE constraint_type = 'primary_key'
