SELECT
    * EXCLUDE (change_id, updated_at),
    IF(change_id IS NULL, 'kept', IF(company_id IN (SELECT company_id FROM crm_company), 'replaced', 'inserted')) AS outcome
FROM ${stream_company_upserts}
