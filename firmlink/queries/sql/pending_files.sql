SELECT file_name[:-5] AS source_file, row_number() OVER (ORDER BY file_name[:-5]) AS queue_position
FROM incoming_files
WHERE ends_with(file_name, '.csv') AND file_name[:-5] NOT IN (SELECT source_file FROM load_ledger)
