SELECT * FROM ${ingest_list_files} WHERE source_file IN (SELECT source_file FROM load_ledger)
