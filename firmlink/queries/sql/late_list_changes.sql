WITH on_time AS MATERIALIZED (
    SELECT * FROM purchased_company
    ANTI JOIN (FROM list_deliveries ORDER BY arrived_at DESC, source_file DESC LIMIT 1) USING (source_file)
), earlier AS (
    WITH purchased_company AS (FROM on_time)
    SELECT * FROM ${judged_records}
)
SELECT
    record_key, earlier.status AS old_status, later.status AS new_status,
    earlier.matched_id AS old_matched_id, later.matched_id AS new_matched_id,
    earlier.company_id AS old_company_id, later.company_id AS new_company_id
FROM earlier JOIN ${judged_records} AS later USING (record_key)
WHERE old_status <> new_status OR old_matched_id IS DISTINCT FROM new_matched_id OR old_company_id <> new_company_id
