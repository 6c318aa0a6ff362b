SELECT row_id AS record_key, * EXCLUDE (row_id, source, primary_contact)
FROM ${staged_rows}
WHERE source_file IS NOT NULL
