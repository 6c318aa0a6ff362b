WITH corrected_folder AS MATERIALIZED (
    FROM corrected_files UNION ALL FROM incoming_files ANTI JOIN corrected_files USING (file_name)
), earlier AS (
    WITH purchased_company AS MATERIALIZED ${rebuild_landing}
    FROM ${judged_records}
), later AS (
    WITH incoming_files AS (FROM corrected_folder), purchased_company AS MATERIALIZED ${rebuild_landing}
    FROM ${judged_records}
)
SELECT
    record_key, earlier.company_name AS old_company_name, later.company_name AS new_company_name,
    earlier.status AS old_status, later.status AS new_status,
    earlier.matched_id AS old_matched_id, later.matched_id AS new_matched_id,
    earlier.company_id AS old_company_id, later.company_id AS new_company_id
FROM earlier FULL JOIN later USING (record_key)
WHERE (old_company_name, old_status, old_matched_id, old_company_id)
    IS DISTINCT FROM (new_company_name, new_status, new_matched_id, new_company_id)
