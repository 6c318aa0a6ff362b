SELECT (row_number() OVER ())::INT AS sort_position, * FROM (FROM ${naive_import} ORDER BY ALL NULLS LAST LIMIT 120)
