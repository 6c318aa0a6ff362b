SELECT
    record_key, status = 'duplicate_of_crm' AS is_known,
    IF(is_known, matched_id, NULL)::BIGINT AS company_id, IF(is_known, name_sim, NULL) AS name_sim
FROM ${judged_records}
