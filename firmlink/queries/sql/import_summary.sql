SELECT
    (SELECT count(*) FROM crm_company) + count(company_id) AS companies_total,
    count(company_id) AS companies_imported,
    count(*) AS records_processed,
    count(matched_id) AS duplicates_blocked,
    (SELECT count(*) FROM ${duplicate_report}) AS duplicate_pairs,
    (SELECT count(DISTINCT record_key) FROM ${duplicate_report}) AS records_in_pairs
FROM ${judged_records}
