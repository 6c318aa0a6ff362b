SELECT * FROM ${ingest_list_files} WHERE source_file = (SELECT min(source_file) FROM ${pending_files})
