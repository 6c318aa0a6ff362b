WITH ledger AS MATERIALIZED (
    SELECT * FROM load_ledger
    UNION ALL
    SELECT source_file, queue_position + (SELECT coalesce(max(load_seq), 0) FROM load_ledger)
    FROM ${pending_files}
    WHERE queue_position <= 2
), purchased_company AS MATERIALIZED (
    SELECT * FROM ${ingest_list_files} SEMI JOIN ledger USING (source_file)
)
SELECT source_file, load_seq, count(status) AS records, count(*) FILTER (status = 'new') AS imported
FROM ledger LEFT JOIN ${judged_records} USING (source_file)
GROUP BY ALL
